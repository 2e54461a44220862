"""Token ids of many texts by the tokenizers and sentencepiece libraries.

Where no token of a vocabulary reaches across the start of a word, texts fall into
pieces there. A step of texts is cut into pieces, the library sees each distinct
piece once, and the texts' ids are gathered from the pieces' ids. Texts that can't
be cut safely reach the library whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from tickscope.llm.bpe import _byte_letters

# Characters of the texts that are cut and gathered in one step.
STEP_CHARACTERS = 12_000_000
# Pieces that are joined to one text for the library.
JOINED_PIECES = 1000
# Signs that Unicode keeps free for a program's own use: a space inside a piece, the start of a text, a whole text.
INNER_SPACE, START, WHOLE = "﷐", "﷑", "﷒"
OWN_SIGNS = re.compile(f"[{INNER_SPACE}{START}{WHOLE}]").search


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for lengths[0] values, then the same for each further start."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PieceEncoder:
    """Encodes texts by their distinct pieces; subclasses say where texts can be cut and call the library."""

    token_lengths: np.ndarray  # bytes of each token
    behind_space = " "  # what a piece behind a space begins with
    alone = f"[{INNER_SPACE}{START}{WHOLE}]"  # signs of pieces that can't be joined

    def can_cut(self, text: str) -> bool:
        """Whether the text may be cut into pieces at all."""
        raise NotImplementedError

    def mark_inner(self, text: str) -> str:
        """The text with every space at which it must not be cut turned into INNER_SPACE."""
        raise NotImplementedError

    def library(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = self.library(texts)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), sizes

    def _ids_of_later(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces behind a space. The library gets many in one text; bytes tell whose tokens are whose."""
        cuts = np.append(np.arange(0, len(pieces), JOINED_PIECES), len(pieces)).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(cuts, pieces.cast(pa.string())), " ").to_pylist()
        ids, _ = self._ids_of([self.behind_space + text for text in texts])
        ends, borders = np.cumsum(self.token_lengths[ids]), np.cumsum(pc.binary_length(pieces).to_numpy() + 1)
        last = np.searchsorted(ends, borders)
        if len(pieces) and (last[-1] != len(ids) - 1 or (ends[last] != borders).any()):
            raise ValueError("the tokenizer does not keep the bytes of its texts")
        return ids, np.diff(last, prepend=-1)

    def encode_step(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each."""
        whole, marked = [], []
        for text in texts:
            if OWN_SIGNS(text) or not self.can_cut(text):
                marked.append(f"{WHOLE}{len(whole)}")
                whole.append(text)
            else:
                marked.append(START + self.mark_inner(text))
        lists = pc.split_pattern(pa.array(marked, pa.large_string()), " ")
        coded = lists.flatten().dictionary_encode()
        pieces, codes = coded.dictionary, coded.indices.to_numpy()

        # Distinct pieces by kind: those behind a space, and those that the library has to see alone.
        is_alone = pc.match_substring_regex(pieces, self.alone).to_numpy(zero_copy_only=False)
        alone = []
        for piece in pieces.filter(pa.array(is_alone)).to_pylist():
            if piece[0] == WHOLE:
                alone.append(whole[int(piece[1:])])
            else:
                alone.append((piece[1:] if piece[0] == START else self.behind_space + piece).replace(INNER_SPACE, " "))
        ids_alone, sizes_alone = self._ids_of(alone)
        ids_later, sizes_later = self._ids_of_later(pieces.filter(pa.array(~is_alone)))

        sizes, starts = np.zeros((2, len(pieces)), np.int64)
        sizes[is_alone], sizes[~is_alone] = sizes_alone, sizes_later
        starts[is_alone], starts[~is_alone] = np.cumsum(sizes_alone) - sizes_alone, np.cumsum(sizes_later) - sizes_later + len(ids_alone)
        in_text = sizes[codes]
        ids = np.concatenate([ids_alone, ids_later])[ranges(starts[codes], in_text)]
        return ids, np.diff(np.concatenate([[0], np.cumsum(in_text)])[lists.offsets.to_numpy()])

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """In steps: the place of the step's first text, the ids of all its texts, and the number of ids of each.

        A null text counts as empty.
        """
        step, size, first = [], 0, 0
        for text in texts:
            step.append(text or "")
            size += len(step[-1])
            if size >= STEP_CHARACTERS:
                yield first, *self.encode_step(step)
                step, size, first = [], 0, first + len(step)
        if step:
            yield first, *self.encode_step(step)


# A space in a byte-level vocabulary that doesn't start a word.
LOOSE_SPACE = re.compile(r" (?!\S)")


class LibraryEncoder(PieceEncoder):
    """Encodes exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Unless ``special``, the names of special tokens are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True) -> None:
        # Spark keeps every core busy with a task of its own; threads of the library would only hinder each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = not special
        settings = json.loads(definition)
        split = settings.get("pre_tokenizer") or {}
        self.in_words = settings.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        added = settings.get("added_tokens", [])
        self.names = re.compile("|".join(re.escape(t["content"]) for t in added if special or not t["special"]) or r"(?!)").search
        self.token_bytes = [b""] * self.tokenizer.get_vocab_size()
        if self.in_words:
            letters = _byte_letters()
            for token, i in settings["model"]["vocab"].items():
                self.token_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.token_lengths = np.fromiter(map(len, self.token_bytes), np.int64)

    def can_cut(self, text: str) -> bool:
        return self.in_words and not self.names(text)

    def mark_inner(self, text: str) -> str:
        return LOOSE_SPACE.sub(INNER_SPACE, text)

    def library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


# The letter that stands for a space in sentencepiece vocabularies.
SPACE_LETTER = "▁"
TOUCHING_SPACE = re.compile(rf"(?<![^ {SPACE_LETTER}]) | (?![^ {SPACE_LETTER}])")


class SentencePieceEncoder(PieceEncoder):
    """Encodes exactly as ``SentencePieceProcessor.encode(text)`` does."""

    behind_space = ""  # the library itself puts a space before every text
    alone = f"[{INNER_SPACE}{START}{WHOLE}{SPACE_LETTER}]"

    def __init__(self, model: bytes) -> None:
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        settings = ModelProto.FromString(model)
        normal, trained = settings.normalizer_spec, settings.trainer_spec
        plain = normal.name == "identity" and normal.add_dummy_prefix and not normal.remove_extra_whitespaces and not trained.treat_whitespace_as_suffix
        # Cutting is safe for merges of neighbours, if no piece holds a space behind another letter.
        one_way = not any(SPACE_LETTER in p.piece.lstrip(SPACE_LETTER) for p in settings.pieces)
        self.in_words = plain and one_way and trained.model_type == trained.BPE and trained.byte_fallback
        pieces = map(sp.id_to_piece, range(sp.get_piece_size()))
        self.token_bytes = [bytes([int(p[3:-1], 16)]) if sp.is_byte(i) else p.replace(SPACE_LETTER, " ").encode() for i, p in enumerate(pieces)]
        self.token_lengths = np.fromiter(map(len, self.token_bytes), np.int64)

    def can_cut(self, text: str) -> bool:
        return self.in_words

    def mark_inner(self, text: str) -> str:
        loose = "  " in text or SPACE_LETTER in text or text[:1] == " " or text[-1:] == " "
        return TOUCHING_SPACE.sub(INNER_SPACE, text) if loose else text

    def library(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def library_encoder(definition: str, special: bool = True) -> LibraryEncoder:
    """The encoder of a tokenizer definition (JSON text), built once per process."""
    return LibraryEncoder(definition, special)


@lru_cache(maxsize=2)
def sentencepiece_encoder(model: bytes) -> SentencePieceEncoder:
    """The encoder of a sentencepiece model file's content, built once per process."""
    return SentencePieceEncoder(model)
