"""Quality rules, personal data, fingerprints, classifier and language identification."""

from __future__ import annotations

import re
from collections import Counter

from corpus import frame, split_words, texts, words

from cuadre.llm.fingerprints import edited, fingerprints, likeness, neighbour_fingerprints
from cuadre.llm.language_id import identify, visible_text
from cuadre.llm.personal_data import personal_spans, redacted
from cuadre.llm.quality_classifier import classify
from cuadre.llm.quality_rules import quality_rules


def test_rule_counts_equal_plain_counting(spark):
    values = [*texts(), "a b c a b c", "same line here\nsame line here\n\n \n", "# * $ %% <x>"]
    for row in quality_rules(frame(spark, values)).collect():
        text = values[row.doc_id] or ""
        own = split_words(text)
        windows = Counter(tuple(own[i : i + 3]) for i in range(len(own) - 2))
        covered = {i + k for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if split_words(line))
        expected = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(own) < 50 or 2 * len(covered) > len(own))
        assert not (row.kept and row.base_failed)


def test_formats_are_found_whole(spark):
    # Made-up addresses and numbers.
    values = ["ü a@b.c_d@e.f, 1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111-1111 1111 4111111111111112 +1 (415) 555-2671.", None, "", "9" * 30000, "a@b" + ".c" * 9000]
    docs = frame(spark, values)
    spans = personal_spans(docs)
    got = {r.doc_id: [(s.kind_no, values[r.doc_id][s.start : s.end]) for s in r.base] for r in spans.collect()}
    assert got[0] == [(0, "a@b.c"), (0, "_d@e.f"), (1, "1.2.3.4"), (1, "5.6.7.8")]
    assert got[1] == [(3, "+1 (415) 555-2671")]  # the two card numbers run into one group of digits
    assert got[2] == got[3] == got[4] == [] and got[5] == [(0, values[5])]
    clean = {r.doc_id: r.text for r in redacted(docs, spans).collect()}
    assert "a@b.c" not in clean[0] and "[email]" in clean[0] and clean[2] is None


def test_fingerprints_tell_edits_from_other_texts(spark):
    values = texts()
    rows = {r.doc_id: r for r in neighbour_fingerprints(frame(spark, values)).collect()}
    for i, text in enumerate(values):
        changed = edited(text or "", values[(i + 1) % len(values)] or "")
        own, other = fingerprints([text or "", changed])
        assert (rows[i].fingerprint, rows[i].edited_fingerprint, rows[i].n_chars) == (own, other, len(text or ""))
        assert rows[i].near_edited == likeness(own, other)
    long, unlike = " ".join(words(3000, 1)), " ".join(words(3000, 2))
    a, b, c = fingerprints([long, edited(long, unlike), unlike])
    assert 0.3 < likeness(a, b) < 0.7 and likeness(a, c) < 0.1 and likeness(a, a) == 1


def test_classifier_on_held_out_documents(spark):
    good = [" ".join(words(80, n)) + "." for n in range(60)]
    bad = [" ".join(w + "$$%" for w in words(80, 100 + n)) for n in range(60)]
    docs = frame(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id bigint, quality int")
    kept = {r.doc_id: r.kept for r in classify(docs, labels).collect()}
    assert len(kept) == 122 and not kept[120] and not kept[121]
    assert sum(kept[i] == (i < 60) for i in range(1, 120, 2)) >= 57
    assert classify(docs, labels.where("false")).count() == 122
    assert classify(docs.where("false"), labels).count() == 0


def test_language_of_pages(spark):
    docs = spark.createDataFrame([("the house and the garden " * 20, "en"), ("das haus und der garten " * 20, "de"), (None, "en"), ("x", None)], "text string, lang string")
    rows = [
        (1, "https://a.example.org/1", "<html lang='de'><p>der garten und das haus</p>"),
        (2, "https://a.example.org/2", "<html lang=en><script>das und der</script>the garden and the house"),
        (3, None, None),
        (4, "no address", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.lang for r in identify(pages, docs).collect()}
    assert got[1] == "de" and got[2] == "en" and set(got) == {1, 2, 3, 4}
    assert identify(pages, docs.where("false")).count() == 0
    assert identify(pages.where("false"), docs).count() == 0


def test_a_page_of_opening_brackets_takes_no_longer_than_others():
    assert visible_text("<" * 1_000_000) == "<" * 1_000_000
    assert visible_text("1 < 2 <b>bold</b>") == "1 < 2  bold "
