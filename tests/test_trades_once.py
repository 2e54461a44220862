"""Each exchange trade reaches the raw zone once, over batches, restarts and repeated publishing."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from tickscope.streaming import jobs
from tickscope.streaming.sources import frame_stream, published_stream


def _frame(product="BTC-USD", price="1.5", **fields):
    # Made-up ticker frames.
    return json.dumps({"type": "ticker", "product_id": product, "price": price, "last_size": "2", "side": "buy", "time": "2026-03-02T00:00:00Z", **fields})


BATCHES = [
    [_frame(trade_id=7, price="3"), _frame(trade_id="7", price="4"), _frame("ETH-USD", trade_id=7), _frame(), _frame(trade_id=None), _frame(trade_id=""), _frame(trade_id=8, price="abc")],
    [_frame(trade_id=7, price="5"), _frame(trade_id=8, price="6"), _frame(trade_id=9), "{oops"],
    [_frame(trade_id=9), _frame(trade_id=8), _frame(trade_id=10, price="1e3"), _frame(trade_id=10)],
]


def test_first_frame_of_each_trade_lands_once(spark, scratch):
    source, topic, raw = f"{scratch}/frames", f"{scratch}/topic", f"{scratch}/raw"
    frames = [value for batch in BATCHES for value in batch]
    first, seen = {}, set()
    for n, value in enumerate(frames):
        frame = json.loads(value) if value != "{oops" else {}
        key = (frame.get("product_id"), str(frame.get("trade_id") or "") or f"frame {n}")
        if frame.get("price", "abc") != "abc" and key not in seen:
            seen.add(key)
            first[n] = (str(frame.get("trade_id") or "") or None, frame["product_id"], float(frame["price"]))
    at = 0
    for k, batch in enumerate(BATCHES):
        table = pa.table({"frame_id": range(at, at + len(batch)), "conn_id": [1] * len(batch), "value": batch})
        at += len(batch)
        spark.createDataFrame([], "x int").write.mode("ignore").parquet(source)
        pq.write_table(table, f"{source}/{k}.parquet")
        if k != 1:  # the second and third batch arrive during one run
            jobs.publish_trades_once(frame_stream(spark, source, max_files=1), topic, f"{scratch}/c1")
            jobs.land_trades_once(published_stream(spark, topic, max_files=1), raw, f"{scratch}/c2")
    # A publisher that retries sends a record again.
    spark.read.parquet(topic).select("key", "value").write.parquet(f"{topic}/batch=000000000099")
    jobs.land_trades_once(published_stream(spark, topic), raw, f"{scratch}/c2")
    landed = jobs.read_landed_trades(spark, raw).collect()
    assert len(landed) == len(first) == spark.read.text(raw).count()
    assert {r.frame_id: (r.trade_id, r.symbol, r.price) for r in landed} == first
