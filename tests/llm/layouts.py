"""Synthetic HTML pages that embed the same article in a variety of site layouts."""

ARTICLE_BLOCKS = [
    "The harbour reopens",
    "Boats returned on Monday after three weeks of repairs to the quay & its lamps.",
    "At last.",
    "The harbour master said that the north pier stays closed until the spring tides are over.",
]
TEXT = "\n\n".join(ARTICLE_BLOCKS)

TITLE, *TEXTS = (block.replace("&", "&amp;") for block in ARTICLE_BLOCKS)
HEADING_HTML = f"<h1>{TITLE}</h1>"
ONE, TWO, THREE = (f"<p>{text}</p>" for text in TEXTS)
BODY_HTML = ONE + TWO + THREE
NAV_LINKS_HTML = (
    "<ul><li><a href='/'>Home</a></li><li><a href='/news'>All of the news</a></li></ul>"
)
COMMENT_HTML = "<p>I have moored there for twenty years, and never saw the water as high as it was.</p>"
COOKIE_NOTICE_HTML = (
    "We store small files on your device to remember your settings. <button>OK</button>"
)
FOOTER_HTML = "<footer><p>Printed and published by the harbour office.</p></footer>"
AD_TEXT = "Buy the best anchors on the whole coast today."

LAYOUTS = {
    "semantic": (
        f"<header><h1>Coast Post</h1><nav>{NAV_LINKS_HTML}</nav></header>"
        f"<div class=cookie-bar>{COOKIE_NOTICE_HTML}</div>"
        f"<main><article>{HEADING_HTML}{ONE}<aside>Sale: ropes at half price.</aside>{TWO}{THREE}</article>"
        f"<section id=comments><h2>Replies</h2>{f'<article>{COMMENT_HTML}</article>' * 4}</section>"
        f"</main>{FOOTER_HTML}"
    ),
    "named": (
        f"<div id=top>{NAV_LINKS_HTML}</div><div id=wrap><div class=post>{HEADING_HTML}<div class=text>{ONE}"
        f"<div class=advert><p>{AD_TEXT}</p></div>{TWO}{THREE}</div><div class=commentList>"
        f"{COMMENT_HTML * 5}</div></div><div class=sidebar><h3>About</h3>{COMMENT_HTML}</div></div>"
        "<form><p>Get our letter every week.</p><input></form>"
    ),
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{HEADING_HTML}{BODY_HTML}</table><div>&copy; Coast Post</div>",
    "anonymous": (
        f"<div class=a1>{COOKIE_NOTICE_HTML}</div><div class=b2>{NAV_LINKS_HTML}</div><div class=c3>{HEADING_HTML}{BODY_HTML}</div>"
        f"<div class=d4>{f'<div class=e5><b>ann</b>{COMMENT_HTML}</div>' * 3}</div>"
        f"<div class=f6>{NAV_LINKS_HTML}</div>"
    ),
    "section named by its topic": (
        f"<nav>{NAV_LINKS_HTML}</nav><article>{HEADING_HTML}{ONE}<section id=side-effects>{TWO}{THREE}</section>"
        f"</article>{FOOTER_HTML}"
    ),
    "page builder": (
        f"<nav>{NAV_LINKS_HTML}</nav><main>{HEADING_HTML}<div class=elementor-widget-container>{BODY_HTML}</div></main>"
        f"{FOOTER_HTML}"
    ),
    "whole page in a form": (
        f"<form><input type=hidden><div class=menu>{NAV_LINKS_HTML}</div><div><h2>{TITLE}</h2>{BODY_HTML}</div>"
        "<div class=footer>&copy; Coast Post</div></form>"
    ),
    "only the article in a form": f"<form id=aspnetForm><h2>{TITLE}</h2>{BODY_HTML}</form>",
    "advert inside a paragraph": (
        f"<article>{HEADING_HTML}{ONE.replace('Monday', f'Monday <span class=ad>{AD_TEXT}</span>')}{TWO}"
        f"{THREE}</article>{FOOTER_HTML}"
    ),
    "marked word inside a paragraph": (
        f"<main>{HEADING_HTML}{BODY_HTML.replace('Monday', '<span class=search-highlight>Monday</span>')}</main>"
    ),
    "plain divs": f"<div>{NAV_LINKS_HTML}</div><div>{HEADING_HTML}{BODY_HTML}</div><div>&copy; 2025 Coast Post</div>",
    "bare": HEADING_HTML + BODY_HTML,
    "line breaks": f"<div id=nav>{NAV_LINKS_HTML}</div><div id=story>{HEADING_HTML}{'<br><br>'.join(TEXTS)}</div>",
    "roles": (
        f"<div role=banner>Coast Post</div><div role=main>{HEADING_HTML}{BODY_HTML}</div>"
        f"<div role=complementary>{COMMENT_HTML}</div><div role=contentinfo>{COMMENT_HTML}</div>"
    ),
    "tagged post": (
        f"<div class=site-header>{NAV_LINKS_HTML}</div><article class='post tag-social-life category-rail'>"
        f"<header class=entry-header>{HEADING_HTML}</header><div class=entry-content>{BODY_HTML}</div>"
        f"<footer class=entry-footer>Filed under harbours.</footer></article>"
        f"<div id=comments class=comments-area><ol>{f'<li>{COMMENT_HTML}' * 6}</ol></div>"
    ),
    "more comment than article": (
        f"<article>{HEADING_HTML}{BODY_HTML}<div class=comments>{COMMENT_HTML * 30}</div></article>{FOOTER_HTML}"
    ),
    "sidebar first": (
        f"<div class=row><div class='col-4 sidebar'><h2>About us</h2>{COMMENT_HTML * 3}</div>"
        f"<div class=col-8>{HEADING_HTML}{BODY_HTML}</div></div>"
    ),
    "paragraphs as divs": (
        f"<nav>{NAV_LINKS_HTML}</nav><section>{HEADING_HTML}{BODY_HTML.replace('p>', 'div>')}</section>"
        f"<aside>{AD_TEXT}</aside>"
    ),
    "a block for each paragraph": (
        f"<header>{NAV_LINKS_HTML}</header><div class=page>"
        + "".join(
            f"<div class=pb-widget><div>{block}</div></div>"
            for block in (HEADING_HTML, ONE, TWO, THREE)
        )
        + f"</div>{FOOTER_HTML}"
    ),
    "prefixed names": (
        f"<div class=cp-nav>{NAV_LINKS_HTML}</div><div class=cp-story>{HEADING_HTML}{ONE}{TWO}<div class=cp-advert>"
        f"{AD_TEXT}</div>{THREE}</div><div class=cp-comments>{COMMENT_HTML * 2}</div>"
    ),
    "layout named for its sidebar": (
        f"<div class='layout sidebar-right'><div class=primary><h2>{TITLE}</h2>{BODY_HTML}</div>"
        f"<aside>{COMMENT_HTML}</aside></div>"
    ),
    "sidebar far longer than the article": (
        f"<div><h2>{TITLE}</h2>{BODY_HTML}</div><div class=sidebar-right>{COMMENT_HTML * 40}</div>"
    ),
}

# Held-out set: not used to tune the model features or the synthetic page generator.
HELD_OUT_LAYOUTS = {
    "wiki": (
        f"<div id=mw-head>{NAV_LINKS_HTML}</div><div id=content class=mw-body>{HEADING_HTML}<div id=bodyContent>"
        f"<div class=mw-parser-output>{ONE}<div id=toc><h2>Contents</h2>{NAV_LINKS_HTML}</div>{TWO}{THREE}"
        f"</div></div></div><div id=footer><ul><li>This page was last edited in March.</ul></div>"
    ),
    "documentation": (
        f"<nav class=docs-nav-side>{NAV_LINKS_HTML * 9}</nav><section class=docs-nav-content-wrap>"
        f"<div role=main class=document><section id=harbour>{HEADING_HTML}{BODY_HTML}</section></div>{FOOTER_HTML}"
    ),
    "utility classes": (
        f"<div class='flex items-center'>{NAV_LINKS_HTML}</div><div class='mx-auto max-w-2xl'>{HEADING_HTML}"
        f"<div class='mt-4 space-y-6'>{BODY_HTML}</div></div>"
        "<div class='text-xs'>&copy; Coast Post</div>"
    ),
    "teasers below": (
        f"<main><article>{HEADING_HTML}{BODY_HTML}</article><section><h2>Read next</h2>"
        f"{f'<article><h3><a href=/>Storm warning lifted</a></h3>{COMMENT_HTML}</article>' * 3}</main>"
    ),
    "dialog first": (
        f"<dialog open>{COMMENT_HTML}{COOKIE_NOTICE_HTML}</dialog><div id=app><div>{HEADING_HTML}{BODY_HTML}</div></div>"
    ),
    "nested tables": (
        f"<center><table><tr><td colspan=2><a href=/>Coast Post</a><tr><td>{NAV_LINKS_HTML}<td><table><tr>"
        f"<td>{HEADING_HTML}<tr><td><font>{BODY_HTML}</font></table></table></center>"
    ),
    "block and element names": (
        f"<div class=story><div class=story__header>{HEADING_HTML}</div>"
        f"<div class=story__share>{NAV_LINKS_HTML}</div>"
        f"<div class=story__body>{ONE}<div class=story__promo>{AD_TEXT}</div>{TWO}{THREE}</div></div>"
    ),
    "threaded replies": (
        f"<div id=main>{HEADING_HTML}{BODY_HTML}</div><div id=discussion><ul><li><b>ann</b>{COMMENT_HTML}"
        f"<ul><li><b>bo</b>{COMMENT_HTML * 2}</ul></ul>"
        "<form>Your reply <textarea></textarea></form></div>"
    ),
    "quotation": (
        f"<header><p>News of the coast since 1921.</p>{NAV_LINKS_HTML}</header>{HEADING_HTML}{ONE}"
        f"<blockquote>{TWO}</blockquote>{THREE}{FOOTER_HTML}"
    ),
    "custom elements": (
        f"<site-bar>{NAV_LINKS_HTML}</site-bar><main><story-page>{HEADING_HTML}{BODY_HTML}</story-page>"
        f"<div class=newsletter-cta><p>{AD_TEXT}</p><input></div></main>"
    ),
    "generated names": (
        f"<div class=Nav_root__x1>{NAV_LINKS_HTML}</div><div class=Post_body__k9>{HEADING_HTML}{BODY_HTML}</div>"
        f"<div class=Sidebar_root__q2>{COMMENT_HTML * 2}</div><div class=Footer_root__z7>{COMMENT_HTML}</div>"
    ),
    "layout named for its menu": (
        f"<div id=page class=menu-top><nav>{NAV_LINKS_HTML}</nav><section><h3>{TITLE}</h3>{BODY_HTML}</section>"
        f"{FOOTER_HTML}</div>"
    ),
    "cards": (
        f"<div class='navbar navbar-dark'>{NAV_LINKS_HTML}</div><div class=card><div class=card-body>{HEADING_HTML}"
        f"{BODY_HTML}</div></div><div class='card comments'>{COMMENT_HTML * 2}</div>{FOOTER_HTML}"
    ),
    "paywall pitch": (
        f"<article>{HEADING_HTML}{ONE}{TWO}<div class=subscribe-box><p>{AD_TEXT}</p><button>Join</button>"
        f"</div>{THREE}</article><div role=dialog>{COOKIE_NOTICE_HTML}</div>"
    ),
    "two rails": (
        f"<div class=left-rail>{NAV_LINKS_HTML}</div><div class=well>{HEADING_HTML}{BODY_HTML}</div>"
        f"<div class=right-rail><h3>Letters</h3>{COMMENT_HTML * 4}</div>"
    ),
}
