"""Articles on pages whose class names the labeller has never seen; all pages are made up for the test."""

import pytest

from spendlens.llm import html_text

PARTS = ["The river town",
         "Early in the spring the water rose above the old bridge, and the people of the lower streets carried their goods uphill.",
         "Nobody had expected it so soon.",
         "By the end of the week the mill stood dry again, although its wheel was gone and the road to the market had to be rebuilt."]

LAYOUTS = {
    "wiki": '<body class="mediawiki"><div id="mw-panel"><ul><li><a href=a>Main page</a><li><a href=b>Random page</a><li><a href=c>Help</a></ul></div>'
            '<div class="mw-body"><div class="mw-parser-output">{}</div></div><div id="catlinks"><a href=d>Rivers</a></div>'
            '<div id="f-list"><ul><li>This page was last edited on 3 May.<li><a href=p>Privacy policy</a></ul></div>',
    "German names": '<div class="kopf"><a href=a>Startseite</a> <a href=b>Kontakt</a></div><div class="inhalt">{}</div>'
                    '<div class="fuss"><a href=i>Impressum</a> <a href=d>Datenschutz</a></div>',
    "French names": '<div id="entete"><ul><li><a href=a>Accueil</a><li><a href=b>Actualités</a></ul></div><div id="contenu">{}</div>'
                    '<div id="pied"><p><a href=m>Mentions légales</a></p></div>',
    "forum": '<div class="topbar"><a href=a>Forum index</a></div><div class="thread"><div class="msg">{}</div></div>'
             '<div class="bottombar"><a href=x>Register</a><a href=y>Log in</a></div>',
    "no names": "<center><a href=a>Back</a></center><hr>{}<hr><center><small><a href=m>Mail me</a></small></center>",
    "columns": '<div class="row"><div class="col-3"><h3>Latest</h3><ul><li><a href=a>Storm warning</a><li><a href=b>Harvest fair</a></ul></div>'
               '<div class="col-9">{}</div></div><div class="row"><a href=p>Imprint</a></div>',
    "shop": '<div class="navbar"><a href=a>Shop</a><a href=b>Cart</a></div><div class="blog-detail">{}</div>'
            '<div class="usp-bar"><span>Free shipping</span></div><div class="legal"><span>© River Press</span></div>',
}


#: Pages where parts of the article are still lost, or notices around it stay.
UNSOLVED = {
    "generated names": '<div class="css-1x2"><div class="css-9ab"><a href=a>World</a><a href=b>Sport</a><a href=c>Culture</a></div>'
                       '<div class="css-77q">{}</div><div class="css-0zz"><a href=s>Subscribe</a><a href=t>Terms</a></div></div>',
    "table": "<table><tr><td colspan=2><a href=a>Home</a> | <a href=b>News</a> | <a href=c>Links</a></td></tr>"
             "<tr><td><a href=d>Archive</a><br><a href=e>Guestbook</a></td><td>{}</td></tr><tr><td colspan=2>Copyright 2003 River Press</td></tr></table>",
    "unnamed notice": "<div><a href=a>Home</a><a href=b>About</a><a href=c>Contact</a></div><div>{}</div>"
                      "<div>© 2020 River Press. All rights reserved.</div>",
}


def _texts(spark, layouts):
    body = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*PARTS)
    pages = spark.createDataFrame([(name, page.replace("{}", body)) for name, page in layouts.items()], "name string, html string")
    found = html_text.extract_text(pages, html_text.train(pages)).collect()
    return {r.name: r.text for r in found}


def test_articles_without_what_surrounds_them(spark):
    assert _texts(spark, LAYOUTS) == dict.fromkeys(LAYOUTS, " ".join(PARTS))


@pytest.mark.xfail(reason="plain blocks next to an article look like a part of it")
def test_articles_among_plain_blocks(spark):
    assert _texts(spark, UNSOLVED) == dict.fromkeys(UNSOLVED, " ".join(PARTS))
