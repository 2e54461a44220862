"""Made-up web pages whose main text is marked, to learn page layouts from.

Elements that hold main text carry the class word ``mainmark``; the model never
sees that word.
"""

MAIN = "mainmark"

PAGES = (
    """<html><head><title>Rain</title></head><body><header class="site-header"><div class="logo">Daily</div><nav><ul><li><a href="/">Home</a></li><li><a href="/w">World</a></li></ul></nav></header>
    <article class="mainmark"><h1>Rain returns to the valley</h1><p>After weeks of heat the first rain fell on Monday night.</p><p>Farmers said it came just in time for the late crops.</p><ul><li>Ten millimetres in the north</li></ul></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">A longer road for the old bridge</a></li></ul></aside><footer>Copyright Daily. All rights reserved.</footer></body></html>""",
    """<body><div id="cookie-notice" class="banner notice">We use cookies to make this site better for you.<button>Accept</button></div><div class="menu"><a>Start</a><a>Shop</a></div>
    <main><div class="content"><div class="mainmark"><h2>How to sharpen a knife</h2><p>Hold the blade at a low angle and draw it over the stone.</p><blockquote><p>Slow strokes are better than fast ones.</p></blockquote><p>Turn it round and repeat.</p></div>
    <div class="ad advertisement">Buy our new stone today and save a third.</div></div></main><section id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>Great advice, my knives have never been this sharp before.</p></div><form><label>Your name</label><input></form></section><footer><p>Imprint and contact</p></footer></body>""",
    """<body><nav class="breadcrumb"><a>Home</a> <a>Science</a></nav><div class="post"><div class="mainmark"><h1>A quiet comet</h1><p>The comet passed the sun last week without much dust.</p></div><div class="ads ad">An offer made for readers of this page only.</div><div class="mainmark"><p>Observers expect it back in eighty years.</p>
    <pre>magnitude 9</pre><table><tr><td>Distance</td><td>Two units</td></tr></table></div></div><div class="related"><h4>Related stories</h4><p>A comet that nobody saw coming at all.</p></div><div class="share social"><a>Share</a></div><div class="newsletter subscribe"><p>Sign up for our weekly letter and never miss a story.</p></div></body>""",
    """<body><div class="header"><h1>Village news</h1><p>News from the village since long ago.</p></div><div class="sidebar widget"><p>The weather is fine today, with some clouds.</p></div><section><div class="entry mainmark"><p>The school opens its new hall on Friday.</p><p>All neighbours are invited to come and look around.</p></div></section>
    <div class="footer"><p>Written and printed in the village.</p></div></body>""",
    """<body><ul class="nav navigation"><li>One</li><li>Two</li></ul><div class="ad">Warm socks for cold feet, in all sizes.</div><article><div class="mainmark"><h1>Bread</h1><p><b>Mix flour, water and salt.</b></p><p>Let it rest for a night.</p><figure><figcaption>A loaf from the oven.</figcaption></figure></div><div class="promo"><p>Order our book of recipes now and bake along.</p></div><div class="mainmark"><p>Bake it until it sounds hollow.</p></div>
    <section class="comments"><article class="comment"><p>Mine came out flat, but it tasted good.</p></article></section></article><div role="complementary"><p>More from this author is to be found here.</p></div><footer><p>Terms of use</p></footer></body>""",
    """<body><div class="alert notice"><p>This site will be closed on Sunday night for repairs.</p></div><div class="content"><div class="search"><form><p>Search our whole archive of old papers</p></form></div><div class="mainmark"><h1>Old maps</h1><p>The library has put its oldest maps on show.</p><dl><dt>Opening hours</dt><dd>Ten to six</dd></dl></div></div><div class="popup modal overlay"><p>Wait, do not leave before you have seen this.</p></div><div class="replies responses"><div class="reply"><p>I saw them and they are lovely.</p></div></div><div class="disclaimer legal copyright"><p>No guarantee is given for anything said here.</p></div></body>""",
    """<body><main class="mainmark"><h1>Notes on a walk</h1><p>We left at dawn and followed the river.</p><h2>The way back</h2><p>It was dark when we came home.</p></main><aside><p>Other walks that you may like as well.</p></aside><div class="sponsored sponsor"><p>Boots that last for a lifetime of walks.</p></div><div class="pagination pager"><a>Next</a></div></body>""",
    """<body><nav><ul><li><a>Eins</a></li><li><a>Zwei</a></li></ul></nav><div class="ad">Ein Angebot, das es nur heute gibt.</div><article class="mainmark"><h1>Ein Tag am See</h1><p><b>Ein Tag am See beginnt mit Nebel.<br><p>Dann kommt die Sonne.</p><p>Am Abend wird es still.</p></article><footer>&copy; am See</footer></body>""",
    """<body class="no-sidebar comments-open"><div class="wrapper has-sidebar"><div class="entry mainmark"><h1>The ferry</h1><p>The ferry sails again from the first of May.</p></div><div class="sidebar"><p>Timetables of all other lines are here.</p></div></div><footer><p>Harbour office</p></footer></body>""",
    """<body><div class="page with-ad"><article class="mainmark"><h1>The mill</h1><p>The old mill grinds again after a hundred years.</p></article><div class="ad">Flour by the sack, brought to your door.</div></div></body>""",
)

# Words that name elements without main text, and the elements that never hold any.
ISLAND_WORDS = (
    "ad ads advert advertisement sponsored promo banner cookie consent notice alert popup modal newsletter subscribe signup "
    "sidebar widget related recommended menu nav navbar navigation breadcrumb breadcrumbs toolbar share social comment comments "
    "reply replies disqus footer masthead topbar login search pagination tags copyright disclaimer"
).split()
ISLAND_TAGS = ("aside", "nav", "footer", "form", "menu", "button", "select")

_ISLANDS = [(f'<div class="{word}">', "</div>") for word in ISLAND_WORDS] + [(f"<{tag}>", f"</{tag}>") for tag in ISLAND_TAGS]

# Each such element once within an article and once beside text in plain markup.
PAGES += tuple(
    f"""<body>{opened}<p>Something else to read before it.</p>{closed}<article><header class="mainmark"><h1>A plain story</h1></header><p class="mainmark">It begins on a cold morning in the hills.</p>
    {opened}<p>Words that are not part of the story at all.</p>{closed}<p class="mainmark">It ends the same evening by the fire.</p></article></body>"""
    for opened, closed in _ISLANDS
) + tuple(
    f"""<body><header><h1>The name of this site</h1><p>And its motto.</p></header><div>{opened}Other things on this page{closed}<div><h1 class="mainmark">A plain note</h1><p class="mainmark">Nothing around this text says what it is.</p><div class="mainmark">It is simply there for all to read.</div></div>
    {opened}<p>More things that readers pass over.</p>{closed}</div></body>"""
    for opened, closed in _ISLANDS
)
