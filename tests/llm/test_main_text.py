"""Tests for main text extraction from web pages."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.made_up_texts import words
from wordcast.llm.main_text import LineBlockConfig, extract_main_text

ONE, TWO, CHAT = (" ".join(words(seed, 60)) for seed in range(3))
MENU_HTML = "<ul>" + '<li><a href="/">Somewhere else</a>' * 5 + "</ul>"
COPYRIGHT_NOTICE = "All rights reserved. " * 12
STORY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TOLD = f"Title\n{ONE}\n{TWO}"
PAGES = {
    "semantic": (
        f"<head><title>T</title><style>p{{}}</style><script>a='</p>{CHAT}'</script></head>"
        f"<header>Site</header><nav>{MENU_HTML}</nav><article><header><h1>Title</h1></header>"
        f'<p>{ONE}<div class="ad">{CHAT}</div><p>Yes.<p>{TWO}</p><form><p>{CHAT}</form>'
        f'<section id="userComments"><article>{CHAT}</article></section></article>'
        f"<aside>{CHAT}</aside><div>{CHAT}</div><footer>{CHAT}</footer>",
        f"Title\n{ONE}\nYes.\n{TWO}",
    ),
    "unnamed boxes": (
        f"<div>Welcome to the site</div>{MENU_HTML}<div><h2>Title</h2><p>{ONE}</p><p>No.</p>"
        f"<p>{TWO}</p><p>End.</p></div>{MENU_HTML}<div>All rights reserved.</div>",
        f"Title\n{ONE}\nNo.\n{TWO}\nEnd.",
    ),
    "inline markup": (
        '<P title="a > b">A <B>bo</b>ld&nbsp;\n <a href=x>link</a> &amp;amp; 1 < 2&#33;'
        "<!-- <p>x --><span hidden>no</span><br/>&lt;b&gt;",
        "A bold link &amp; 1 < 2!\n<b>",
    ),
    "wrapped in a form": (
        f"<form>{MENU_HTML}<h1>Title</h1><p>{ONE}</form>",
        f"Title\n{ONE}",
    ),
    "layout classes": (f'<div class="has-sidebar"><p>{ONE}</div>', ONE),
    "story after a stub of a main box": (f"<main>Skip</main><div>{ONE}</div>", ONE),
    "misleading class on the article": (
        f'<article class="post comments-open">{STORY}</article><div>{COPYRIGHT_NOTICE}</div>',
        TOLD,
    ),
    "inside a layout box": (
        f'<div class="layout sidebar-right">{STORY}</div><p>{COPYRIGHT_NOTICE}',
        TOLD,
    ),
    "inside a header box": (
        f'<div class="sticky-header"><nav>Up</nav><article>{STORY}</article></div><p>{COPYRIGHT_NOTICE}',
        TOLD,
    ),
    "sections named for their topic": (
        f'<article>{STORY}<h2 id="social-history">Past</h2><section id="related-work"><p>Yes.',
        f"{TOLD}\nPast\nYes.",
    ),
    "short closing section": (
        f'<main><section id="story">{STORY}</section><section id="end"><p>End.</section></main>',
        f"{TOLD}\nEnd.",
    ),
    "short article and a long notice": (
        f'<article><p>Closed today.</article><div class="legal">{COPYRIGHT_NOTICE}</div>',
        "Closed today.",
    ),
    "longer comments under an unknown name": (
        f'<article><p>{ONE}</article><div id="disqus_thread">' + f"<p>{CHAT}" * 9,
        ONE,
    ),
    "a story under a doubtful name still surges": (
        f'<article><h1>Title</h1><p>So.</p><div class="share-enabled"><p>{ONE}<p>{TWO}</div>'
        '<div class="share-bar">Tell a friend.</div></article>',
        f"Title\nSo.\n{ONE}\n{TWO}",
    ),
    "loose labels around the story": (
        f"Home<br>News<br>Shop{STORY}Top<br>Map<br>Jobs",
        TOLD,
    ),
    "table inside an unmarked story": (
        f"<div><p>{ONE}<table><tr><td>1<td>2<td>3<td>4</table><p>{TWO}<p>End.</div>",
        f"{ONE}\n1\n2\n3\n4\n{TWO}\nEnd.",
    ),
    "inline furniture": (f'<p>{ONE} <span class="ad">Buy!</span> So.', f"{ONE} So."),
    "only comments": (
        '<div class="comments">' + f'<div class="comment">{CHAT}' * 5000,
        "",
    ),
    "short end after furniture": (
        f"<article><p>{ONE}</p><aside>{MENU_HTML}</aside><p>End.</p></article>",
        f"{ONE}\nEnd.",
    ),
    "links in an article": (
        f'<article><p>{ONE}<p><a href="/">The source</a><p>So.</p>{MENU_HTML}<p>End.</article>',
        f"{ONE}\nThe source\nSo.\nEnd.",
    ),
    "boxes without hints": (
        f'<div class="k1">Welcome</div><div class="k2"><div>{ONE}</div><div>So.</div></div>'
        '<div class="k3"><p>Nice post, thank you!</div>',
        f"{ONE}\nSo.",
    ),
    "teasers": (
        f'<main><article><p>{ONE}</article><article class="teaser">More</article>{CHAT}</main>',
        ONE,
    ),
    "story beside a marked teaser": (
        f"<article><p>Read this next.</article><div><p>{ONE}<p>So.<p>{TWO}</div>",
        f"{ONE}\nSo.\n{TWO}",
    ),
    "story in the main box, teaser outside": (
        f"<main><p>{ONE}<p>{TWO}</main><article>Read this next.</article><div>{CHAT}</div>",
        f"{ONE}\n{TWO}",
    ),
    "story beside a small content box": (
        f'<div class="content">Read this next.</div><div><p>{ONE}</div>',
        ONE,
    ),
    "short article in the main box": (
        f"<main><article>Hi</article></main><div>{CHAT}</div>",
        "Hi",
    ),
    "only furniture": (f"<nav>{MENU_HTML}</nav><footer>Bye", ""),
    "broken": ("</div></p><div>" * 20_000 + f"Deep &#{'9' * 5000};<a href='", "Deep �"),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    html, expected = PAGES[name]
    assert LineBlockConfig().main_text(html) == expected


def test_content_spans_extend_from_density_peak_to_surrounding_gaps():
    lengths = [30, 0, 0, 0, 20, 400, 0, 5, 300, 0, 0, 0, 90, 0, 0, 0, 500]
    assert list(LineBlockConfig().stretches(lengths)) == [[4, 5, 7, 8], [16]]


def test_content_spans_match_brute_force_expansion_from_each_peak():
    for seed in range(2000):
        rng = Random(seed)
        lengths = [
            400,
            *rng.choices([0, 0, 0, 4, 12, 40, 90, 300], k=rng.randint(2, 25)),
        ]
        rng.shuffle(lengths)
        windows = [range(start, start + 3) for start in range(len(lengths) - 2)]
        density = {window: sum(lengths[n] for n in window) for window in windows}
        gap_threshold, peak_threshold = max(density.values()) * 0.1, max(
            density.values()
        ) * (1 / 3)
        gaps = {
            n
            for w in windows
            if density[w] <= gap_threshold
            for n in w
            if 3 * lengths[n] <= gap_threshold
        }
        expected = set()
        for start in set(range(len(lengths))) - gaps:
            span_start = max((n for n in gaps if n < start), default=-1) + 1
            span_end = min((n for n in gaps if n > start), default=len(lengths))
            if sum(lengths[start : min(start + 3, span_end)]) >= peak_threshold:
                expected.update(n for n in range(span_start, span_end) if lengths[n])
        assert sum(LineBlockConfig().stretches(lengths), []) == sorted(expected)


def nameless_page(seed: int) -> tuple[str, str]:
    """Return the HTML and article text of a synthetic page whose divs have random or no classes."""
    rng = Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(words(rng.getrandbits(32), rng.randint(min_words, max_words)))

    def wrap_in_div(content: str) -> str:
        attribute = f' class="k{rng.getrandbits(20)}"' if seed % 2 else ""
        return f"<div{attribute}>{content}</div>"

    def make_boilerplate() -> str:
        links = [
            f'<a href="/">{make_text(1, 5)}</a>' for _ in range(rng.randint(3, 12))
        ]
        fragments = [
            " | ".join(links),
            "<ul><li>" + "<li>".join(links) + "</ul>",
            make_text(3, 50),
        ]
        fragments += [
            f"<p>{make_text(3, 12)}</p><p>{make_text(3, 12)}</p>",
            f"<p>{make_text(5, 60)}</p>",
        ]
        return "".join(map(wrap_in_div, rng.sample(fragments, rng.randint(1, 4))))

    body = [
        make_text(40, 150),
        make_text(40, 150),
        *(make_text(1, 90) for _ in range(rng.randrange(8))),
    ]
    rng.shuffle(body)
    title = make_text(1, 9)
    template = rng.choice(["<p>%s</p>", "<div>%s</div>", "%s<br><br>"])
    article_html = wrap_in_div(
        f"<h1>{title}</h1>" + "".join(template % paragraph for paragraph in body)
    )
    return make_boilerplate() + rng.choice([wrap_in_div, str])(
        article_html + make_boilerplate()
    ), "\n".join([title, *body])


def test_text_density_finds_article_without_semantic_markup():
    for html, article in map(nameless_page, range(500)):
        assert LineBlockConfig().main_text(html) == article


def test_zero_density_thresholds_retain_even_marked_boilerplate():
    html, article = PAGES["semantic"]
    assert LineBlockConfig(surge_share=0, dive_share=0).main_text(html).count(CHAT) == 6
    assert CHAT not in article


def test_returns_non_null_text_for_every_page(table):
    pages = [None, "", "plain", "plain", f"<p>{ONE}" * 3000]
    extracted_df = extract_main_text(
        table("html string, text int", [(page, 0) for page in pages])
    )
    expected = ["", "", "plain", "plain", "\n".join([ONE] * 3000)]
    assert [row.text for row in extracted_df.collect()] == expected
