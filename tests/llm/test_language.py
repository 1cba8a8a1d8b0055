"""Language of pages: each piece of evidence decides where the others are silent."""

from __future__ import annotations

import time
import random

from sensorgrid.llm.language import identify_languages, language_profiles, visible_text

# Made-up vocabularies for the test.
WORDS = {"de": "und der die nicht schön über straße", "en": "and the with which thing house", "fr": "le une où été chaque maison"}


def prose(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def test_visible_text():
    page = "<html><!-- a <b> --><style>p{}</style><SCRIPT x>var t='</p>';</SCRIPT><p>one&amp;<b>two</b></p>"
    assert visible_text(page).split() == ["one&", "two"] and visible_text(None) == ""


def test_evidence(spark):
    rng = random.Random(9)
    docs = [(lang, prose(rng, lang, 50)) for lang in WORDS for _ in range(30)] + [(None, "xx"), ("en", None)]
    profiles = language_profiles(spark.createDataFrame(docs, "lang string, text string"))
    assert list(profiles) == ["de", "en", "fr"]
    pages, truth = [], {}

    def add(url, html, lang):
        pages.append((len(pages), url, html, "x"))
        truth[len(pages) - 1] = lang

    for i in range(60):
        lang = rng.choice(list(WORDS))
        add(f"http://h{i}.example.com/", f'<html lang="{lang}"><p>{prose(rng, lang, 40)}</p>', lang)
    for _ in range(20):
        add("https://www.seite.example/a", f"<p>{prose(rng, 'de', 30)}</p>", "de")
    add("https://www.seite.example/b", "", "de")  # the host decides
    add("https://neu.seite.example:80/b", None, "de")  # the domain decides
    add("http://other.test/", '<HTML class=x lang=fr-CA><img src="x">', "fr")  # the markup decides
    add("http://other.test/", f'<html lang="en"><p>{prose(rng, "fr", 60)}</p>', "fr")  # the text outweighs the markup
    pages += [pages[-1]] * 2
    add(None, None, None)
    add("http://long.test/", "<p>" + prose(rng, "en", 100_000), "en")
    table = spark.createDataFrame(pages, "page_id long, url string, html string, lang string")
    got = identify_languages(table, profiles).collect()
    assert len(got) == len(pages)
    for row in got:
        assert truth[row.page_id] in (row.lang, None), row
        assert 0 < row.confidence <= 1
    assert identify_languages(table.limit(0), profiles).count() == 0
    assert identify_languages(table, {}).first().lang is None


def test_hidden_parts_take_time_with_the_length():
    """Made-up pages of a megabyte that never close what they open."""
    start = time.monotonic()
    for part in ("<", "<!--", "<script ", "<script></script ", "<p "):
        visible_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 5
    assert visible_text("<p>one<!-- x --> <b class='y'>two</b><script>no</script > three &amp; 4 < 5").split() == ["one", "two", "three", "&", "4", "<", "5"]
