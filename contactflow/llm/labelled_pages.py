"""Small invented pages with their main text marked, to train the extraction model.

``data-main="1"`` marks an element and all below it as content, ``"0"`` as not.
"""

PAGES = [
    """<body><header class="site-header"><h1>The Daily Sample</h1><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav></header>
<div class="cookie notice">We use cookies. <a href="/c">Accept</a></div>
<main data-main="1"><article><h1>Harbour reopens</h1><p>The old harbour opened again on Monday after two years of work on its walls.</p>
<p>Boats came in before noon.</p><h2>Next steps</h2><ul><li>Paint the light house</li><li>Dredge the channel</li></ul>
<div class="share social" data-main="0"><a href="/s">Share this</a></div></article></main>
<section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>Great news for the whole town, I cannot wait to see it.</p></div></section>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten best beaches</a></li></ul></aside>
<footer><p>&copy; The Daily Sample. All rights reserved.</p></footer></body>""",
    """<body><nav class="menu"><ul><li><a href="/a">Start</a></li><li><a href="/b">Shop</a></li><li><a href="/c">Help</a></li></ul></nav>
<div class="ad">Buy two lamps and get one free this week.</div><article data-main="1"><h1>How glass is made</h1>
<p>Sand, soda and lime melt at a very high heat.</p><p>Ok.</p><p>Workers then shape the glass while it is soft, and let it cool slowly so that it does not crack.</p></article>
<footer>&copy; glass.example &middot; A short line of text. Another one.</footer></body>""",
    """<body><div id="header"><a href="/">Garden blog</a></div><div id="breadcrumb" class="breadcrumbs"><a href="/">Home</a> &gt; <a href="/t">Trees</a></div>
<div id="content" class="content post entry" data-main="1"><h2>Planting a pear tree</h2><p>Dig a hole twice as wide as the roots.</p>
<blockquote>Patience grows the best fruit.</blockquote><table><tr><td>Depth</td><td>60 cm</td></tr></table><pre>water daily</pre>
<div class="related" data-main="0"><h4>Related posts</h4><ul><li><a href="/p">Pruning in winter</a></li></ul></div></div>
<form class="newsletter" action="/s"><p>Sign up for our newsletter and never miss a post.</p><button>Send</button></form>
<div id="sidebar" class="widget"><p>About the author of this blog and their garden.</p></div>
<div id="footer"><p>Privacy policy and terms of use</p></div></body>""",
    """<body><div class="banner advert sponsored"><p>Sponsored: the softest shoes you will ever own.</p></div>
<article data-main="1"><header><h1>A quiet election</h1><p>By a reporter</p></header><section><p>Few people voted in the hills this year, as snow closed the roads.</p></section>
<figure><figcaption>Snow on the pass</figcaption></figure><aside class="promo ads" data-main="0"><p>Subscribe now for full access to every story.</p></aside>
<p>Counting ends on Friday.</p><div class="comments" data-main="0"><p>I voted by mail and it was easy.</p></div></article>
<div class="alert popup notice"><p>This site will be down on Sunday night.</p></div><footer class="footer"><ul><li><a href="/i">Imprint</a></li></ul></footer></body>""",
    """<body><div class="nav navigation menu"><a href="/">Home</a> <a href="/w">Weather</a></div><form role="search"><label>Search</label></form>
<div class="article text body" data-main="1"><h1>Rain</h1><div>It rained for nine days.</div><div>Then the river rose over the lower road.</div><p>No.</p></div>
<div class="reader comments discussion"><ul><li>My cellar is full of water, who can lend me a pump for a day?</li></ul></div>
<aside><p>More stories from the valley, each Sunday in your inbox.</p></aside><footer><p>Contact the editors by letter or phone.</p></footer></body>""",
    """<body><nav><ul><li><a href="/x">x</a></li><li><a href="/y">and</a></li></ul></nav><div class="ad">One line.
Second line of it.</div><article data-main="1"><h1>Short</h1><p>Yes.</p><p>One two three four five six seven eight nine ten eleven twelve.</p></article><footer>&copy; host &middot; Some closing words.</footer></body>""",
    """<body><ul class="menu"><li><a href="/1">Recipes</a></li></ul><article data-main="1"><h1>Bean soup</h1><h2>You need</h2>
<ul><li>Two cups of beans</li><li>One onion</li><li>Salt</li></ul><h2>Steps</h2><ol><li>Soak the beans over night.</li><li>Cook them until soft, which takes an hour or more.</li></ol></article>
<div class="sidebar"><ul><li><a href="/2">Lentil soup</a></li></ul></div><footer><p>Soups every day</p></footer></body>""",
    """<body><div class="page"><div class="top"><a href="/">Town museum</a></div><div class="article" data-main="1"><h1>New hall</h1><div>The museum has a new hall for its ships.</div>
<div>It opens in May, when the last of the old boats has been moved over the bridge.</div><div>Entry is free.</div></div><div class="ads">Sleep well in our hotel.</div></div></body>""",
    """<body><div class="wrapper container"><main><div class="article-body story" data-main="1"><p>The bridge is closed until the end of the month while workers replace its cables.</p>
<p>Cars take the tunnel.</p><ul><li>Buses run as usual</li><li>Bikes use the ferry</li></ul></div></main><nav><a href="/">Back</a></nav></div></body>""",
]
