"""Web pages with labelled content, to train the main-text model on.

All pages are made up for this purpose. Elements marked ``data-main="1"`` hold
main text, ``data-main="0"`` inside them do not; the marks are not features.
"""

from __future__ import annotations

from itertools import product

_PROSE = ("The river rose slowly through the night, and by morning the lower fields were under water. "
          "People from the village carried what they could to the old mill on the hill.")
_SHORT = "Nobody had expected it so early."

_TOPS = (
    '<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li></ul></nav>',
    '<header class="site-header"><a href="/">Daily Page</a><div class="menu"><a href="/a">World</a> <a href="/b">Culture</a></div></header>',
    '<div id="navigation" class="navbar"><a href="/x">Start</a><a href="/y">Contact</a></div><div class="breadcrumb"><a href="/">Home</a> / <a href="/n">News</a></div>',
    f'<nav><ul><li><a href="/a">World</a></li><li><a href="/b">Culture</a></li></ul></nav><div class="ad">{_PROSE}</div>',
    '<div class="cookie notice"><p>We use cookies to make this site better for you.</p><button>Accept</button></div><div class="banner ad"><p>Buy one, get another one at half price today.</p></div>',
)
_BOTTOMS = (
    '<footer>&copy; Daily Page &middot; All rights reserved. Printed on the hill.</footer>',
    '<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">A long walk</a></li><li><a href="/2">Rain again</a></li></ul></aside><footer class="footer"><p>Contact us by letter.</p></footer>',
    f'<footer>&copy; Daily Page &middot; {_PROSE}</footer>',
    '<section id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>I remember that night well, we lost the barn and two carts.</p></div></section>',
    '<div class="related"><a href="/3">Read more about rivers</a></div><form class="newsletter subscribe"><p>Get our letter every week.</p><input><button>Send</button></form>',
)
_BODIES = (
    f'<article data-main="1"><h1>High water</h1><p>{_PROSE}</p><p>{_SHORT}</p><div class="ad" data-main="0">Cheap boats for sale, ask today.</div><p>{_PROSE}</p></article>',
    f'<main><div class="content" data-main="1"><h2>High water</h2><p>{_PROSE}</p><blockquote>{_SHORT}</blockquote><ul><li>Boots</li><li>Rope</li></ul></div></main>',
    f'<div class="post entry" data-main="1"><h1>High water</h1><p>{_SHORT}</p><p>{_PROSE} <a href="/m">The mill</a> stood.</p><div class="share social" data-main="0"><a href="/s">Share</a></div></div>',
    f'<div id="article-body" class="story text" data-main="1"><p>{_PROSE}</p><table><tr><td>Level</td><td>Four metres</td></tr></table><pre>{_SHORT}</pre></div>',
    f'<div class="article" data-main="1"><h1>Roads</h1><p>See the <a href="/map">map</a> of it.</p><p>{_SHORT}</p><p>Some <a href="/r">roads</a> are closed until the water falls.</p></div>',
    f'<article data-main="1"><h1>{_SHORT}</h1><p>{_SHORT}</p></article>',
    '<article data-main="1"><h1>Rain</h1><p><b>Rain.<br><p>More rain.</p></article>',
)


def labelled_pages() -> list[str]:
    return [f"<html><head><title>High water</title></head><body>{a}{b}{c}</body></html>" for a, b, c in product(_TOPS, _BODIES, _BOTTOMS)]
