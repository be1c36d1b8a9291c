"""HTML fixtures that embed the same article in different site layouts. All texts and names are fictional."""

TITLE = "Night trains return to the valley"
LEAD = "After eleven years without one, the valley will have a sleeper service again from December."
DETAIL = "The operator has bought twelve carriages and will refit them over the summer at its own works. "
QUOTE = "We were told for years that nobody wanted to sleep on a train."
STOPS = ("Millbrook", "Upper Ford", "Stone Cross")
ENDING = "Tickets go on sale in October."
EXPECTED_MAIN_TEXT = "\n".join(
    map(
        str.strip,
        [TITLE, LEAD, DETAIL * 3, "Where it stops", *STOPS, QUOTE, DETAIL, ENDING],
    )
)

_READER_COMMENT = (
    "My grandfather drove that line for thirty years and he would have been very glad to read this. "
    * 2
)
_BLURB = "A weekly letter about railways, ferries and buses, written by two people who travel too much."
_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("News", "Travel", "Money", "About us")
)
_TEASERS = (
    '<li><a href="/t">Bridge tolls will rise again next spring, says the minister</a></li>'
    * 3
)


def _render_body(inserted_html: str = "", wrap: str = "{}") -> str:
    blocks = [
        f"<p>{LEAD}</p>",
        f"<p>{DETAIL * 3}</p>",
        "<h2>Where it stops</h2>",
        f"<ul>{''.join(f'<li>{stop}</li>' for stop in STOPS)}</ul>",
        f"<blockquote><p>{QUOTE}</p></blockquote>",
        f"<p>{DETAIL}</p>",
        f"<p>{ENDING}</p>",
    ]
    return (
        "".join(map(wrap.format, blocks[:2]))
        + inserted_html
        + "".join(map(wrap.format, blocks[2:]))
    )


SITES = {
    "a blog whose classes list its tags": f"""<div id=page class=site><header class=site-header>
        <p class=site-title><a href=/>Slow Lines</a></p><nav><ul>{_LINKS}</ul></nav></header><main>
        <article class="post-7 post hentry category-social tag-popular author-ann has-comments">
        <header class=entry-header><h1 class=entry-title>{TITLE}</h1></header>
        <div class=entry-content>{_render_body()}</div>
        <footer class=entry-footer>Posted in <a href=/c>Rail</a></footer></article>
        <div id=comments class=comments-area><h2>3 thoughts on this</h2><ol class=comment-list>
        {f"<li class=comment><article class=comment-body><div class=comment-content><p>{_READER_COMMENT}</article>" * 3}
        </ol></div></main>
        <aside class=widget-area><section class=widget><p>{_BLURB}</section></aside></div>""",
    "a grid of columns": f"""<div class="navbar navbar-dark"><ul>{_LINKS}</ul></div><div class=container>
        <div class=row><div class=col-md-8><h1 class=mt-4>{TITLE}</h1>{_render_body()}</div><div class=col-md-4>
        <div class=card><h5 class=card-header>About</h5><div class=card-body>{_BLURB}</div></div>
        <div class=card><ul>{_TEASERS}</ul></div></div></div></div><div class=py-5>&copy; Slow Lines</div>""",
    "every block in wrappers": f"""<header><ul>{_LINKS}</ul></header><main><article><div><div><h1>{TITLE}</h1>
        </div></div>{_render_body(wrap="<div class=css-1x9><div class=css-7ab>{}</div></div>")}</article>
        <section><h2>More stories</h2><ul>{_TEASERS}</ul></section></main><footer>{_BLURB}</footer>""",
    "roles instead of tags": f"""<div role=banner>Slow Lines</div>
        <div role=navigation><ul>{_LINKS}</ul></div>
        <div role=main><h1>{TITLE}</h1>{_render_body()}</div><div role=complementary><p>{_BLURB}</p></div>
        <div role=dialog><p>{_BLURB}</p></div><div role=contentinfo>Made in the valley</div>""",
    "a wiki": f"""<div id=content class=page-body><div id=siteNotice>{_BLURB}</div><h1 id=firstHeading>{TITLE}
        </h1><div id=bodyContent><div class=parser-output>{_render_body(f"<div id=toc><ul>{_LINKS}</ul></div>")}</div>
        <div id=catlinks><ul>{_LINKS}</ul></div></div></div><div id=panel><ul>{_LINKS}</ul></div>
        <div id=footer><ul><li>This page was last edited on a Tuesday.</li></ul></div>""",
    "a title in a hero": f"""<nav><ul>{_LINKS}</ul></nav><div class=hero><h1>{TITLE}</h1></div>
        <div class="wrapper with-sidebar"><div class=story-body>{_render_body()}</div>
        <div class=sidebar><h3>About</h3><p>{_BLURB}</p></div></div><footer>Slow Lines</footer>""",
    "an aside within the article": f"""<article><h1>{TITLE}</h1>
        {_render_body(f"<aside><h3>Read also</h3><p>{_BLURB}</p></aside>")}</article>""",
    "an advert within the article": f"""<article><h1>{TITLE}</h1>
        {_render_body(f"<div id=slot-ad-3><span>Advertisement</span><p>{_BLURB}</p></div>")}</article>""",
    "a newsletter box within the article": f"""<div class=post><h1>{TITLE}</h1>
        {_render_body(f"<div class=newsletter-box><h3>Stay informed</h3><p>{_BLURB}</p></div>")}</div>""",
    "comments within the article": f"""<article><h1>{TITLE}</h1>{_render_body()}<section class=comments>
        <h2>What readers say</h2>{f"<div><b>Ann</b><p>{_READER_COMMENT}</p></div>" * 12}</section></article>""",
    "a body that says what it lacks": f"""<div class=menu><ul>{_LINKS}</ul></div><div><h1>{TITLE}</h1>
        <div class="text no-ads no-comments">{_render_body()}</div></div><div class=footer>{_BLURB}</div>""",
    "comments under a heading alone": f"""<div><ul>{_LINKS}</ul></div><div><h1>{TITLE}</h1>{_render_body()}</div>
        <div><h3>8 comments</h3>{f"<div><div>Ann wrote:</div><p>{_READER_COMMENT}</p></div>" * 8}</div>""",
    "custom elements": f"""<app-root><site-header><ul>{_LINKS}</ul></site-header><story-view><h1>{TITLE}</h1>
        {_render_body().replace("December", "<relative-time>December</relative-time>")}</story-view>
        <comment-list><p>{_READER_COMMENT}</p><p>{_READER_COMMENT}</p></comment-list>
        <cookie-banner><p>{_BLURB}</p></cookie-banner></app-root>""",
    "an advert as a custom element": f"""<article><h1>{TITLE}</h1>
        {_render_body(f"<ad-slot><p>{_BLURB}</p></ad-slot>")}</article>""",
    "names in test attributes": f"""<div data-testid=article-body><h1>{TITLE}</h1>
        {_render_body(f"<div data-component=ad-slot><p>{_BLURB}</p></div>")}</div>
        <section aria-label="Reader comments"><p>{_READER_COMMENT}</p><p>{_READER_COMMENT}</p></section>""",
    "a skip link and hidden text": f"""<a class=skip-link href=#top>Skip to the story</a><article><h1>{TITLE}</h1>
        {_render_body("<div style='visibility: hidden'>Loading the player</div>")}</article>""",
}
