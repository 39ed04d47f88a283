"""Small made-up web pages whose main text is marked, to learn the extraction weights from.

The main text stands between ``<!--main-->`` and ``<!--/main-->``. The pages show
the usual surroundings of an article under their usual names.
"""

LABELLED_PAGES = (
    """<html><head><title>Harbour news</title><meta charset="utf-8"></head><body>
    <header class="site-header"><a href="/">Harbour Courier</a><p>All the news from the quay</p></header>
    <nav><ul><li><a href="/a">Town</a></li><li><a href="/b">Sea</a></li><li><a href="/c">Sport</a></li></ul></nav>
    <div class="ad">Buy two ropes and get a third one free this week only</div>
    <article><!--main--><h1>New crane reaches the harbour</h1><p>The crane came by ship on <b>Monday</b> and was set up within
    two days by a crew of twelve.</p><p>It lifts forty tons and replaces two older ones.<br>The port had waited for it since spring.</p><!--/main--></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Ferry late again</a></li><li><a href="/2">Fog on Sunday</a></li></ul></aside>
    <footer>&copy; Harbour Courier &middot; Imprint and privacy</footer></body></html>""",
    """<html><head><title>Recipe</title></head><body><div id="top-menu" class="menu"><a href="/">Home</a> <a href="/r">Recipes</a> <a href="/t">Tips</a></div>
    <div class="cookie-notice">We use cookies to improve this site. <button>Accept all</button></div>
    <main><!--main--><h1>Barley soup</h1><p>Wash the barley and leave it in water overnight.</p><ul><li>Two carrots, cut small</li><li>One onion</li>
    <li>A handful of parsley</li></ul><blockquote>My grandmother added smoked salt.</blockquote><p>Cook it slowly for an hour and a half.</p><!--/main--></main>
    <section class="comments" id="comments"><h2>Comments</h2><div class="comment"><p>Lovely, we had it twice already this month!</p></div>
    <div class="comment"><p>Mine burnt, what did I do wrong here?</p></div></section>
    <form class="newsletter" action="/s"><label>Get our letter every Friday</label><input type="text"><button>Subscribe</button></form>
    <div class="footer">Contact, terms and imprint</div></body></html>""",
    """<html><body><div class="banner promo">Summer sale, everything must go</div><div class="breadcrumb"><a href="/">Start</a> / <a href="/g">Guides</a></div>
    <div class="content"><!--main--><h2>How to read a tide table</h2><p>Find the day in the first column and the port in the heading.</p>
    <table><tr><td>High water</td><td>Add the difference</td></tr></table><p>Heights are given above chart datum.</p>
    <pre>04:12  3.8 m</pre><!--/main--></div><div class="related"><h3>Read on</h3><a href="/k">Knots for beginners</a><a href="/w">Weather signs</a></div>
    <div class="social share"><a href="/x">Share this page</a></div><div class="sponsored advert">Our partner sells fine binoculars</div>
    <footer><p>Written by volunteers, hosted in the north</p></footer></body></html>""",
    """<html><body><header><div class="logo">Valley Blog</div><nav class="navigation"><a href="/">Posts</a><a href="/me">About</a></nav></header>
    <div class="post"><article><!--main--><header><h1>A walk to the old mill</h1></header><section><p>The path starts behind the church and follows the brook.</p>
    <p>After the second bridge it gets steep, <a href="/map">as the map shows</a>, and <em>slippery</em> when wet.</p></section><!--/main-->
    <div class="adverts">Boots for every path, now with free laces</div><!--main--><p>The mill has been closed since the flood.</p>
    <figure class="media"><img src="m.jpg"><figcaption>The wheel in March</figcaption></figure><!--/main--><footer class="meta">Posted in Walks, three replies</footer></article></div>
    <div class="reply respond">Leave a reply below, all fields are needed</div>
    <aside><div class="widget">Archive: May, June, July and August</div></aside>
    <div class="popup consent">Please agree to our terms before you go on reading</div><div class="disclaimer notice">No liability for wet feet</div></body></html>""",
    """<html><body><nav><a href="/">Library</a> <a href="/q">Search</a></nav><div id="main" class="site-content top-story"><!--main--><h1>Lighthouses of the coast</h1>
    <p>The oldest is the <a href="/n">north light</a>, built after <a href="/s">the storm</a> of that winter.</p><h3>Keepers</h3>
    <p>Each had <a href="/k">two keepers</a> and, later, <a href="/e">an engineer</a>.</p><h3>Lamps</h3><p>Oil came first, then gas, then <a href="/p">power</a>.</p>
    <h3>Today</h3><p>All are run from <a href="/h">the harbour office</a>.</p><!--/main--></div><aside><p>Open from ten to four</p></aside></body></html>""",
    """<html><body><nav><a href="/">Weather desk</a></nav><article><!--main--><h1>Storm warning</h1><div class="byline"><div>By the night desk</div></div>
    <div class="body"><div><p>The wind will rise to ten after midnight and turn north.</p></div><div><p>Boats should stay in port until noon.</p></div>
    <div><div>Trees may fall on the coast road.</div><div>The bridge is closed to lorries.</div></div></div>
    <div>The next report comes at six.</div><!--/main--></article><footer>Weather desk, imprint</footer></body></html>""",
    """<html><body><header><a href="/">Garden letters</a></header><div class="entry"><!--main--><div><h2>Pruning pears</h2></div><div class="text"><div>Wait for a dry day in
    late winter.</div><div>Cut above a bud that points outwards.</div><div><div>Leave the short spurs, as they bear the fruit.</div></div></div>
    <div>Burn what is ill.</div><!--/main--></div><div class="sidebar"><div>Seeds by post</div></div><footer>Imprint</footer></body></html>""",
    """<html><body><div class="masthead"><a href="/">Island post</a></div><div class="main-nav"><a href="/n">News</a> <a href="/t">Trade</a></div>
    <div class="toolbar"><a href="/p">Print</a> <a href="/m">Mail</a> <button>Larger type</button></div><div class="page-body"><!--main--><h1>The ferry gets a new engine</h1>
    <p>It was built in the yard across the sound and fitted within a month.</p><p>The old one goes to the museum.</p><!--/main--></div>
    <div class="related-posts"><a href="/1">Ferry fares rise again</a></div><div class="pagination">Page one of two</div><div class="social-media">Follow us on all channels</div>
    <div id="disqus_thread" class="disqus"><p>I had hoped for a quieter one, to be honest.</p></div><div class="colophon">Set in Garamond and printed on the island</div></body></html>""",
    """<html><body><div class="topnav"><a href="/">Mountain club</a></div><div class="skip-link">Skip to the content</div><main><!--main--><header><h1>Huts open in June</h1></header>
    <p>Snow lies late this year, so the upper huts stay closed for two more weeks.</p><p>Bring your own blankets.</p><!--/main--></main>
    <div class="discussion"><p>Does that hold for the northern hut as well?</p><p>Yes, I asked the keeper.</p></div><div class="responses">Two readers have answered so far</div>
    <div class="newsletter-signup">Get the hut report by mail each week</div><div class="copyright">All pictures by members of the club</div></body></html>""",
)
