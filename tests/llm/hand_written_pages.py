"""Hand-written pages with common site layouts that the training generator does not produce. All are fictional."""

from __future__ import annotations

TITLE = "Harbour opens"
FIRST_PARAGRAPH = "The harbour reopened on Monday after a week of storms, and the first ferries left on time for the islands."
SECOND_PARAGRAPH = "Repairs to the outer wall will take until spring, the council said, and cost more than was first thought."
THIRD_PARAGRAPH = "Earlier studies of the wall found that its footing had shifted by a hand's breadth in only thirty years."
USER_COMMENT = (
    "I was there on Monday and the queue went all the way round the fish market, so come early if you can. "
    * 3
)
AD_TEXT = "Cheap boats for every budget, this week only, with free mooring for the first year."

STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>More soon.</p>"
BODY = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nMore soon."
ARTICLE = f"{TITLE}\n{BODY}"
LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>"
        for name in ("Home", "News", "Sport", "Contact")
    )
    + "</ul>"
)
H1, H2 = f"<h1>{TITLE}</h1>", f"<h2>{TITLE}</h2>"


def wrap_in_site_layout(content: str) -> str:
    return f"<header><a href='/'>Coast Times</a><nav>{LINKS}</nav></header>{content}<footer>&copy; Coast Times</footer>"


def make_article_page(extra_html: str) -> str:
    return wrap_in_site_layout(f"<article>{H1}{STORY}{extra_html}</article>")


# Maps each test case name to (page HTML, expected main text).
PAGES = {
    "wrapper_with_sidebar": (
        wrap_in_site_layout(
            f"<div class='has-sidebar'><article>{H2}{STORY}</article><aside>{LINKS}</aside></div>"
        ),
        ARTICLE,
    ),
    "wrapper_named_sidebar": (
        wrap_in_site_layout(
            f"<div class='content-sidebar-wrap'><main>{H2}{STORY}</main><div class=sidebar><p>{USER_COMMENT}</div></div>"
        ),
        ARTICLE,
    ),
    "page_wide_form": (
        f"<form id=page><input type=hidden>{wrap_in_site_layout(f'<article>{H2}{STORY}</article>')}</form>",
        ARTICLE,
    ),
    "long_comments_in_a_wrapper": (
        wrap_in_site_layout(
            f"""<div class='sidebar-right'><article>{H1}{STORY}</article>
        <div id=comments>{f'<p>{USER_COMMENT}' * 8}</div></div>"""
        ),
        ARTICLE,
    ),
    "long_comments_in_a_form": (
        f"<form><article>{H1}{STORY}</article><ol class=commentlist>{f'<li><p>{USER_COMMENT}' * 8}</ol></form>",
        ARTICLE,
    ),
    "category_classes": (
        f"<header><h1>Coast Times</h1>{LINKS}</header><article class='post category-social tag-popular'>{H2}{STORY}",
        ARTICLE,
    ),
    "section_on_related_work": (
        make_article_page(
            f"<section id='related-work'><h2>Related work</h2><p>{THIRD_PARAGRAPH}</p></section>"
        ),
        f"{ARTICLE}\nRelated work\n{THIRD_PARAGRAPH}",
    ),
    "heading_of_a_discussion": (
        make_article_page(
            f"<h2 id='discussion'>Discussion</h2><p>{THIRD_PARAGRAPH}</p>"
        ),
        f"{ARTICLE}\nDiscussion\n{THIRD_PARAGRAPH}",
    ),
    "highlighted_code": (
        make_article_page(
            "<pre><code>depth = 4 <span class='hljs-comment'># in fathoms</span></code></pre>"
        ),
        f"{ARTICLE}\ndepth = 4 # in fathoms",
    ),
    "advert_in_a_link": (
        make_article_page(f"<a class='ad' href='/buy'><div>{AD_TEXT}</div></a>"),
        ARTICLE,
    ),
    "advert_in_an_insertion": (
        make_article_page(f"<ins class='adsbygoogle'><div>{AD_TEXT}</div></ins>"),
        ARTICLE,
    ),
    "comments_in_a_custom_element": (
        make_article_page(
            f"<comment-list class='comments'><p>{USER_COMMENT}</p></comment-list>"
        ),
        ARTICLE,
    ),
    "custom_element_without_class": (
        make_article_page(f"<amp-ad><div><p>{AD_TEXT}</p></div></amp-ad>"),
        ARTICLE,
    ),
    "hidden_inline_wrapper": (
        make_article_page(
            f"<span hidden><p>{USER_COMMENT}</p></span><p>{THIRD_PARAGRAPH}</p>"
        ),
        f"{ARTICLE}\n{THIRD_PARAGRAPH}",
    ),
    "nested_drawings": (
        make_article_page("<svg><svg><path/></svg><text>Axis label</text></svg>"),
        ARTICLE,
    ),
    "application_shell": (
        f"<app-root><app-nav>{LINKS}</app-nav><app-story>{H1}{STORY}</app-story><app-footer><p>Imprint</p></app-root>",
        ARTICLE,
    ),
    "old_font_wrapper": (
        f"<font class=v><center>{LINKS}</center><div>{H1}{STORY}</div></font>",
        ARTICLE,
    ),
    "blog_theme": (
        f"""<div id=page class=site><div id=masthead><p class=site-title>Coast Times</p>{LINKS}</div>
        <div id=primary class=content-area><div class='post type-post tag-ads'><div class=entry-header>{H1}</div>
        <div class=entry-content>{STORY}<div class=sharedaddy><h3 class=sd-share>Share this:</h3>
        <div class=social-icons>{LINKS}</div></div></div></div><div id=respond><h3>Leave a reply</h3><form>
        <p>Your address will not be published.</p></form></div></div><div class=widget-area><p>{USER_COMMENT}</div></div>""",
        ARTICLE,
    ),
    "landmark_roles": (
        f"""<div role=banner>Coast Times</div><div role=navigation>{LINKS}</div><div role=main>{H1}{STORY}</div>
        <div role=complementary><p>{USER_COMMENT}</p></div><div role=contentinfo>Imprint</div>""",
        ARTICLE,
    ),
    "utility_classes": (
        wrap_in_site_layout(
            f"""<div class='mx-auto flex'><div class='w-2/3 p-4'>{H1}{STORY}</div>
        <div class='w-1/3'>{LINKS}</div></div>"""
        ),
        ARTICLE,
    ),
    "manual_with_contents": (
        f"""<div class=docs-sidebar>{LINKS * 3}</div><div class=document><div class=breadcrumbs>{LINKS}</div>
        <div class=body>{H1}{STORY}<div id=search-options><h2>Search options</h2><p>{THIRD_PARAGRAPH}</p></div></div></div>""",
        f"{ARTICLE}\nSearch options\n{THIRD_PARAGRAPH}",
    ),
    "encyclopaedia": (
        f"""<div id=content>{H1}<div id=bodyContent><p>The <a href=/h>harbour</a> lies on the <a href=/c>coast</a>.</p>
        {STORY}</div></div><div id=site-navigation><h2>Navigation menu</h2>{LINKS}</div>
        <div id=footer>Edited today</div>""",
        f"{TITLE}\nThe harbour lies on the coast.\n{BODY}",
    ),
    "teasers_after_the_article": (
        wrap_in_site_layout(
            f"<main><article>{H1}{STORY}</article><div class=related-posts><h2>Read next</h2>"
            + f"<article><h3><a href=/x>Storm warning</a></h3><p>{AD_TEXT}</p></article>"
            * 3
            + "</div></main>"
        ),
        ARTICLE,
    ),
    "newsletter_between_paragraphs": (
        wrap_in_site_layout(
            f"""<article>{H1}<p>{FIRST_PARAGRAPH}</p><div class='newsletter-box'><h3>Stay informed</h3><p>{AD_TEXT}</p>
        <input><button>Join</button></div><p>{SECOND_PARAGRAPH}</p></article>"""
        ),
        f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "consent_dialog_first": (
        f"<dialog open><h2>Your choices</h2><p>{USER_COMMENT}</p></dialog>"
        + make_article_page(""),
        ARTICLE,
    ),
    "recipe_with_lists": (
        make_article_page(
            "<h2>You need</h2><ul><li>Two herrings<li>One onion</ul><ol><li>Slice the onion thinly.</ol>"
        ),
        f"{ARTICLE}\nYou need\nTwo herrings\nOne onion\nSlice the onion thinly.",
    ),
    "table_and_figure": (
        make_article_page("""<table><tr><th>Pier<th>Depth<tr><td>North<td>4 m</table>
        <figure><img><figcaption>The wall</figure>"""),
        f"{ARTICLE}\nPier\nDepth\nNorth\n4 m\nThe wall",
    ),
    "line_breaks_only": (
        f"<div class=menu>{LINKS}</div><div class=text><b>{TITLE}</b><br><br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div>",
        f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "comments_as_articles": (
        make_article_page(
            f"<section class=comments-area>{f'<article><h4>Ann</h4><p>{USER_COMMENT}</p></article>' * 4}</section>"
        ),
        ARTICLE,
    ),
    "discussion_thread": (
        wrap_in_site_layout(
            f"<article>{H1}{STORY}</article><div id=discussion><h2>12 responses</h2>"
            + f"<div><a href=/u>Ann</a><p>{USER_COMMENT}</p></div>" * 4
            + "</div>"
        ),
        ARTICLE,
    ),
    "sections_only": (
        wrap_in_site_layout(
            f"""<main>{H1}<section><h2>Today</h2><p>{FIRST_PARAGRAPH}</p></section>
        <section><h2>Later</h2><p>{SECOND_PARAGRAPH}</section></main>"""
        ),
        f"{TITLE}\nToday\n{FIRST_PARAGRAPH}\nLater\n{SECOND_PARAGRAPH}",
    ),
    "each_paragraph_wrapped": (
        wrap_in_site_layout(
            f"<article>{H1}<div><div><p>{FIRST_PARAGRAPH}</p></div></div><div><div><p>{SECOND_PARAGRAPH}</p></div></div></article>"
        ),
        f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "sign_in_page": (
        wrap_in_site_layout(
            "<form><h2>Sign in</h2><label>Name</label><input><button>Go</button></form>"
        ),
        "",
    ),
}
