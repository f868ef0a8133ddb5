"""Main text of small made-up pages, well formed and broken."""

import pytest

from payprep.llm import page_text
from payprep.llm.page_text import extract_main_text, main_text

MENU = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">All news, today.</a></li></ul></nav>'
STORY = "A long sentence, which tells the story; it goes on."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        ("no markup at all", "no markup at all"),
        (f"<body>{MENU}<article><h1>Head</h1><p>{STORY}<p>Sh is.</article><footer>&copy; us</footer>", f"Head {STORY} Sh is."),
        (f"<body>{MENU}<div class='content'><h2>Head</h2><p>{STORY}</p><p>{STORY}</p></div><div class=\"ad\">Buy, buy, buy!</div>", f"Head {STORY} {STORY}"),
        ("<article><p>Fish &amp; chips,&nbsp;\n  <b>bo</b>ld &#8212; 1 < 2.<br>Next</p><section class='comments'><p>First! Nice post, thanks.</p></section></article>", "Fish & chips, bold — 1 < 2. Next"),
        (f"<script>if (a < b) '<p>{STORY}</p>'</script><style>p>a{{}}</style><!-- <p>{STORY}</p> --><p>{STORY}</p>", STORY),
        (f'<body class="has-sidebar"><main><p>{STORY}</p></main><aside>Read this too, please.</aside>', STORY),
        (f'<article><p>{STORY}</p><p title="open>cut', f"{STORY} cut"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_article_keeps_lists_and_tables_of_short_entries():
    story = " ".join([STORY] * 12)
    items = [f"Item {i}" for i in range(20)]
    listed = "".join(f"<li>{i}</li>" for i in items)
    cells = "".join(f"<tr><td>{i}</td></tr>" for i in items)
    page = f"<body>{MENU}<article>{f'<p>{story}</p>' * 10}<ul>{listed}</ul><table>{cells}</table>{f'<p>{story}</p>' * 10}</article>"
    assert main_text(page) == " ".join([story] * 10 + items * 2 + [story] * 10)


def test_a_word_in_its_class_does_not_remove_a_paragraph():
    names = ["market-share", "search-tips", "notice-board wide", "Comments-on-law"]
    kept = "".join(f'<p class="{name}">{STORY} {i}</p>' for i, name in enumerate(names))
    page = f'<article>{kept}<p class="notice">Cookies, please.</p><div class="share-buttons">Post it.</div><ul class="big related"><li>More</li></ul></article>'
    assert main_text(page) == " ".join(f"{STORY} {i}" for i in range(4))


def test_tag_paths_select_the_text_of_pages_without_landmarks(monkeypatch):
    links = "".join(f"<li><a href='/{i}'>Go {i}</a></li>" for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><section><h2>Head</h2>{f'<p>{STORY * 5}</p>' * 8}</section><div><ul>{links}</ul></div></body>"
    text = " ".join(["Head", *[STORY * 5] * 8])
    assert main_text(page) == text
    monkeypatch.setattr(page_text, "CONTENT_SHARE", 0.0)
    assert main_text(page) != text and text in main_text(page)


def test_pages_with_odd_rows(spark):
    rows = [(1, None, "old"), (2, f"<p>{STORY}</p>" * 3000, None), (2, "<p>x</p>", None), (None, "<p>x</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    out = extract_main_text(pages).collect()
    assert [(r.page_id, r.text) for r in out] == [(1, ""), (2, " ".join([STORY] * 3000)), (2, "x"), (None, "x")]
    assert extract_main_text(pages.limit(0)).collect() == []
