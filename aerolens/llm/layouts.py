"""Small labelled pages from which the main-text model learns.

The pages are made up for training. Elements with the attribute ``main-text``
hold the article; everything else is page furniture. S, M and L stand for
texts of a few words, a sentence and a paragraph, N for one without a stop.
"""

_M = "The council met again on Tuesday, and nobody left the room before noon."
TEXTS = {"N": "words in a row, without any stop at the end ***", "S": "Read more here", "M": _M, "L": " ".join([_M, "Several members asked for a longer pause."] * 4)}

LAYOUTS = [
    """<nav><ul><li><a>S</a><li><a>S</a><li><a>S</a></ul></nav><div class="ad">M</div>
    <article main-text><h1>S</h1><p>L<p>M<p>L<p>S.</article><footer>&copy; S S</footer>""",
    """<header><div class="logo">S</div><p>M</p></header><nav><a>S</a> <a>S</a></nav><div class="cookie-notice"><p>M</p><button>S</button></div>
    <main><article><header main-text><h1>S</h1></header><p main-text>L</p><h2 main-text>S</h2><p main-text>M</p><p main-text>S.</p>
    <section id="comments"><h3>S</h3><p>M</p><p>L</p><p>S.</p></section></article></main>
    <aside><h3>S</h3><p>M</p><ul><li><a>S</a><li><a>S</a></ul></aside><footer><p>M</p><p>S</p></footer>""",
    """<div id="header"><h1>S</h1></div><div class="main-menu"><a>S</a><a>S</a></div><div class="sidebar"><h3>S</h3><p>L</p><p>M</p></div>
    <div id="content" main-text><h1>S</h1><p>M</p><ul><li>M<li>S<li>M</ul><p>L</p><blockquote>M</blockquote><p>M</p></div>
    <div class="post-comments"><div class="comment"><p>L</p></div><div class="comment"><p>M</p></div></div><div id="footer">M</div>""",
    """<div role="banner">M</div><div role="navigation"><ul><li>S<li>S<li>S</ul></div><div class="article-body"><h1 main-text>S</h1><p main-text>L</p>
    <div class="advertisement"><p>M</p><p>L</p></div><p main-text>L</p><table main-text><tr><td>S<td>S<tr><td>S<td>M</table><p main-text>M</p>
    <form><label>S</label><p>M</p><select><option>S<option>S</select></form></div><div role="contentinfo"><p>M</p></div>""",
    """<div class="topbar"><a>S</a></div><div><h1 main-text>S</h1><p main-text>L</p><p main-text>L</p><p main-text>M</p><p main-text>S.</p></div>
    <div class="newsletter-signup"><h2>S</h2><p>M</p></div><div class="related-posts"><h2>S</h2><p><a>M</a></p><p><a>M</a></p></div><p><a>S</a> <a>S</a></p>""",
    """<aside class="notice"><p>L</p></aside><article><div class="share"><a>S</a><a>S</a></div><h1 main-text>S</h1><p main-text>M</p>
    <aside><p>M</p></aside><p main-text>L</p><pre main-text>M</pre><footer><p>S</p></footer></article>
    <article class="comment"><p>M</p></article><article class="comment"><p>L</p></article>""",
    """<ul class="breadcrumbs"><li><a>S</a><li><a>S</a></ul><section class="story" main-text><h1>S</h1><div>L</div><div>M</div><figure><figcaption>M</figcaption></figure><div>L</div></section>
    <section class="discussion"><h2>S</h2><div>M</div><div>L</div></section><div class="promo banner"><div>M</div></div><div class="legal"><div>L</div></div>""",
    """<div class="consent-popup"><p>L</p><p>M</p></div><header><h2>S</h2><p>S</p></header><main main-text><h1>S</h1><p>M<p>M<p>S.<p>M</main>
    <form class="search"><p>S</p></form><footer><div><p>L</p></div></footer>""",
    """<p main-text>L</p><p main-text>M</p><p main-text>L</p>""",
    """<nav>S</nav><div class="ad">N</div><article main-text><h1>N</h1><p>N</p><p>N</p><p>S</p><p>N</p><p>N</p></article><footer>N</footer>""",
    """<article><h1 main-text>N</h1><p main-text>N</p><p main-text>S</p><div class="ad">L</div><p main-text>S</p><div class="comments"><p>L</p></div></article><footer>&copy; N</footer>""",
    """<main><h1 main-text>S</h1><p main-text>L</p><form><p>M</p><p>L</p></form><p main-text>M</p><form><p>M</p></form></main><form><p>L</p></form>""",
    """<main><p main-text>M</p><div hidden><p>L</p></div><p main-text>N</p><div style="display: none">M</div><nav><p>M</p></nav><p main-text>L</p></main>""",
    """<article><p main-text>L</p><div class="social"><p>M</p></div><dialog><p>M</p></dialog><p main-text>L</p><div class="menu">M</div><p main-text>N</p></article>""",
    """<nav>S</nav><article main-text><p>S.</p></article><footer>M</footer>""",
    """<header>M</header><nav>S</nav><div class="ads">L</div><footer>L</footer>""",
    """<div class="site-branding"><p>S</p><p>M</p></div><div><h1 main-text>S</h1><p main-text>L</p><p main-text>L</p></div>
    <ol class="commentlist"><li><p>M</p><li><p>L</p></ol><p>Copyright 2001 S. M</p>""",
    """<div><h1 main-text>S</h1><p main-text>M</p><p main-text>L</p><p main-text>M</p></div><p>&copy; 2001 S. M</p>""",
    """<div class="leftmenu"><p>S</p><p>M</p></div><div class="maincontent" main-text><h2>S</h2><p>L</p><p>M</p></div><div class="usercomments"><p>L</p><p>M</p></div><p>(c) 2001 M</p>""",
]
