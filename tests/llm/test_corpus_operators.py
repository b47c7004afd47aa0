"""Every corpus operator against a plain Python version, on small texts made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from html import escape

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.llm import (license_rules, licenses, mixing, near_duplicates, packing, pages, quality, search,
                           substrings, tokens, trees)
from offerlens.llm.statistics import FEATURES, MONOTONE, statistics

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _text string, score string"


def texts() -> list[str | None]:
    """Prose with copies, near copies, shared passages, licenses and odd rows."""
    rng = random.Random(3)
    words = ["ab", "Cde", "f", "gh,", "ijk", "élan", "mno", "p!", "qr", "stu"] + [f"w{i}" for i in range(60)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=30))
    near = prose[0].split()
    near[len(near) // 2] = "changed"
    return [*prose, prose[3], prose[3], " ".join(near), passage, f"{prose[5]}\n{passage}\n{prose[6]}",
            f"start {passage} end", f"{prose[8]} Licensed under CC BY-NC 4.0.", "GNU General Public License, version 3",
            "All rights reserved. cc by cc by", None, "", " \t\n", "one", "one", "a b\x1fc", "x" * 5000, "\n\n a \n a \n",
            "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 64, t, "en", [None, "a", "b", "hot", "hot"][i % 5], len(t or ""), "other", "other")
            for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[2]], DOCS).repartition(3)


def pairs(docs) -> list[tuple[int, str]]:
    return sorted({(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()}, key=str)


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_every_license_rule_holds_its_keyword():
    for rule in license_rules.parse():
        assert re.search(rf"(?<![a-z0-9]){rule['keyword']}(?![a-z0-9])", rule["pattern"]), rule


def test_no_license_rule_repeats_a_group_without_bound():
    assert not [r for r in license_rules.parse() if re.search(r"\)(?:[*+]|\{\d+,\})", r["pattern"])]


def test_long_runs_of_license_words_are_scanned(spark):
    long = "may not be copied without " + "prior written " * 20000 + "permission"
    rows = spark.createDataFrame([(1, long), (2, "Not to be copied without prior written permission.")],
                                 "doc_id long, text string")
    got = {r.doc_id: [d.label for d in r.detections or []] for r in licenses.scan(rows).collect()}
    assert got == {1: [], 2: ["proprietary"]}


def test_license_places(docs):
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    for doc_id, text in pairs(docs):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        expected = sorted((i, label) for label, phrase in (
            ("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
            for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        found = got[doc_id].detections or []
        assert got[doc_id].n_words == len(words)
        assert sorted((d.first_word, d.label) for d in found if d.base) == expected
    kept = {d.label for r in got.values() for d in r.detections or [] if not d.suppressed}
    assert {"cc-by-nc-4.0", "gpl-3.0"} <= kept and "cc-by-nc" not in kept


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(docs, max_tokens=256, max_segments=6).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in pairs(docs):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        copies = docs.where(f"doc_id = {doc_id}").count()
        assert sum(p.length for p in by_doc[doc_id]) == copies * len(ids)
        for p in by_doc[doc_id]:
            assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.start:p.start + p.length]
    for sequence in by_sequence.values():
        sequence.sort(key=lambda p: p.offset)
        assert len(sequence) <= 6
        assert [p.offset for p in sequence] == [0, *np.cumsum([p.length for p in sequence])[:-1]]
        assert sum(p.length for p in sequence) <= 256


def test_short_texts_need_no_padding(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("an ox").alias("text")).coalesce(1)
    filled = defaultdict(int)
    for p in packing.pack(rows).collect():
        filled[p.sequence_id] += p.length
    assert all(n & (n - 1) == 0 for n in filled.values())


def test_capitals_with_marks_keep_their_ids():
    from tokenizers import Tokenizer

    content = tokens.tokenizer_file("word_bpe_49k.json").decode()
    texts = [f"An {letters}a End" for letters in
             ("J\u030c", "H\u0331", "T\u0308", "W\u030a", "Y\u030a", "E\u0301", "J\u0591\u030c", "\u00c9 J")]
    expected = [Tokenizer.from_str(content).encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in tokens.WordTokenizer(content).ids([t.encode() for t in texts])] \
        == expected


def test_packing_keeps_to_the_limit_of_loss(spark):
    rows = spark.createDataFrame([(i, "ask me " * 20, "an answer " * (i % 7)) for i in range(50)],
                                 "doc_id long, prompt string, text string")
    loss = defaultdict(int)
    for p in packing.pack(rows, prompt_col="prompt", max_tokens=512, max_loss_tokens=40).collect():
        loss[p.sequence_id] += p.loss_tokens
    assert max(loss.values()) <= 40 and sum(loss.values()) == sum(2 * (i % 7) + 1 for i in range(50))


@pytest.mark.parametrize("rule", ["first", "most"])
def test_line_tokens_add_up(docs, rule):
    encoding, spans = tokens.byte_encoding(tokens.tokenizer_file("byte_bpe_50k.tiktoken"))
    got = defaultdict(dict)
    for r in tokens.token_counts(docs.dropDuplicates(["doc_id", "text"]), rule).collect():
        got[r.doc_id][r.line] = r.n_tokens
    for doc_id, text in pairs(docs):
        assert sum(got[doc_id].values()) == len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("gap", [" ", "\n", "\t ", "\u3000", "\n\x1c"])
def test_long_white_space_is_encoded_with_the_text(gap):
    encoding, _ = tokens.byte_encoding(tokens.tokenizer_file("byte_bpe_50k.tiktoken"))
    for length in (4095, 4096, 4097, 8192):
        for text in (f"a{(gap * length)[:length]}word", (gap * length)[:length], f"{' ' * length}.{' ' * length}b"):
            assert tokens.encode_whole(encoding, text).tolist() == encoding.encode_ordinary(text)
    assert len(tokens.encode_whole(encoding, " " * 1_000_000 + "word")) == 1_000_000


def test_token_over_a_border_goes_by_the_rule():
    class Fixed:  # one token for "a\n\nb", another for "c"
        def encode_ordinary(self, _):
            return [0, 1]

    spans = np.array([4, 1])
    assert tokens.attributed(b"a\n\nbc", Fixed(), spans, "first")[0].tolist() == [1, 0, 1]
    assert tokens.attributed(b"\nabcd", Fixed(), spans, "most")[0].tolist() == [0, 2]


def test_statistics_against_plain_counts(docs):
    for _, text in pairs(docs):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)} if len(words) < 500 else None
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts, features = statistics((text or "").encode())
        assert counts[:4] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                              len(lines) - len(set(lines))]
        assert inside is None or counts[4] == len(inside)
        assert np.isfinite(features).all()


def test_trees_learn_and_keep_directions():
    rng = np.random.default_rng(1)
    x = rng.random((3000, len(FEATURES)))
    y = ((x[:, 2] < 0.5) & (x[:, 1] > 0.2)).astype(float)
    model = trees.fit(x[:2000], y[:2000], MONOTONE)
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    low = x[:50].copy()
    for j in np.flatnonzero(np.array(MONOTONE) < 0):
        steps = []
        for value in np.linspace(0, 1, 20):
            low[:, j] = value
            steps.append(model.probability(low))
        assert (np.diff(steps, axis=0) <= 1e-12).all()
    assert trees.fit(x[:0], y[:0]).probability(x[:3]).tolist() == [0.5] * 3


def test_quality_keeps_columns_and_rows(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(64)] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    model = quality.train(docs, labels)
    assert quality.score(docs, model).count() == docs.count()
    assert quality.accepted(docs, model, 0.0).exceptAll(docs).isEmpty()


def test_search_against_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-90, 90, (300, 9))
    vectors[100:180] = vectors[0]  # one very common vector
    rows = [(i, [float(c) / 256 for c in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [float("nan")] * 9), (1000, [None] * 9), (None, [1.0] * 9), rows[7]]
    found = search.whole_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>"))
    got = [tuple(r) for r in search.top_k(found, found.where("vec_id % 20 = 0"), group=4).collect()]
    expected = []
    for i in range(0, 300, 20):
        best = sorted((-int(vectors[i] @ v), j) for j, v in enumerate(vectors) if j != i)[:5]
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(got) == expected


def test_mix_meets_targets_and_caps(spark):
    rows = spark.createDataFrame([(i, "w " * (i % 9), ["a", "b", None][min(i % 20, 2)]) for i in range(6000)],
                                 "doc_id long, text string, source string")
    got = mixing.with_copies(rows).select("source", "mix.*").toPandas()
    total = got["size"].sum()
    for _, part in got.groupby("source", dropna=False):
        assert part["target"].iloc[0] <= 2 * part["size"].sum() + 1e-6 and part["copies"].max() <= 2
        assert abs((part["size"] * part["copies"]).sum() / part["target"].iloc[0] - 1) < 0.1
    assert abs(got.groupby("source", dropna=False)["target"].first().sum() - 1.5 * total) < 1e-3
    assert mixing.mix(rows).count() == got["copies"].sum() and mixing.mix(rows).columns == rows.columns


def test_repeated_passages_against_all_windows(docs):
    width, seen, expected = 13, {}, {}
    rows = pairs(docs)
    for doc_id, text in rows:
        words = split(text)
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            seen[window] = min(seen.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        words = split(text)
        gone = {i + k for i in range(len(words) - width + 1) if seen[tuple(words[i:i + width])] < doc_id
                for k in range(width)}
        expected[doc_id] = hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest()
    found = substrings.without_repeats(docs, width)
    assert found.count() == docs.count() and set(docs.columns) <= set(found.columns)
    for r in found.collect():
        assert hashlib.sha256(b" ".join(split(r.text))).hexdigest() == expected[r.doc_id]


def test_factors_run_on_in_one_earlier_document(spark):
    prose = [f"w{i}" for i in range(400)]
    other = [f"v{i}" for i in range(60)]
    rows = spark.createDataFrame([(1, " ".join(prose)), (2, " ".join(other)),
                                  (3, " ".join(["x", *prose[20:320], *other[10:50], "y"]))], "doc_id long, text string")
    texts = rows.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = substrings.factors(texts, substrings.shared_anchors(texts, 13), 13)
    got = sorted((r.doc_id, r.first_word, r.n_words, r.reference, r.reference_word) for r in found.collect())
    assert got == [(3, 1, 300, 1, 20), (3, 301, 40, 2, 10)]


def test_windows_across_factor_borders_are_checked(spark):
    """The last document goes on after a factor in words that only another document holds with the factor's end."""
    a, c = [f"a{i}" for i in range(20)], [f"c{i}" for i in range(5)]
    texts = [["p", *a, "q"], ["r", *a[10:], *c, "s"], ["t", *a, *c, "u"]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: (r.text, [tuple(s) for s in r.spans]) for r in substrings.without_repeats(rows, 13).collect()}
    assert left == {0: (" ".join(texts[0]), []), 1: (" ".join(texts[1]), []), 2: ("t u", [(1, 25)])}


@pytest.mark.parametrize("seed", range(3))
def test_repeats_of_few_words_against_all_windows(spark, seed):
    """Texts of two words, with repeated ids, share windows everywhere and with many documents."""
    rng, width = random.Random(seed), 8
    rows = [(rng.randrange(40), " ".join(rng.choices("ab", k=rng.randrange(60)))) for _ in range(60)]
    first, expected = {}, []
    for doc_id, text in rows:
        for i in range(len(text.split()) - width + 1):
            window = tuple(text.split()[i:i + width])
            first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        words = text.split()
        gone = {i + k for i in range(len(words) - width + 1) if first[tuple(words[i:i + width])] < doc_id for k in range(width)}
        expected.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(tuple(r) for r in substrings.without_repeats(docs, width).select("doc_id", "text").collect()) == sorted(expected)


def test_near_duplicates_against_all_pairs(docs):
    rows, sets = pairs(docs), {}
    for doc_id, text in rows:
        words = split((text or "").encode().lower().decode())
        sets[doc_id] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, width=2).collect()}
    assert got == {(i, len(s), group[i]) for i, s in sets.items()}
    kept = near_duplicates.first_of_groups(docs, width=2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group[i] for i in sets})


def test_own_columns_survive_clashing_names(spark):
    names = ["n_words", "spans", "repeated", "found_in", "first_word", "text_id", "first_id", "first_text"]
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(i, f"{text} {end}") for i, end in enumerate(["", " ".join(f"v{i}" for i in range(40))])], "doc_id long, text string") \
        .select("*", *[F.lit(c).alias(c) for c in names])
    for made, n in ((substrings.without_repeats(rows, 13), 2), (near_duplicates.first_of_groups(rows), 2)):
        assert [tuple(r) for r in made.select(names).collect()] == [tuple(names)] * n


def test_main_text():
    page = f"""<!DOCTYPE html><title>t</title><nav><a>menu</a></nav><div class="cookie-notice">we use cookies</div>
      <article><h1>Head &amp; line</h1><p>Some <b>bo</b>ld text<br>here.<p>Ti.</p><script>x="</p>"</script>
      <aside>see also</aside><form>search</form>{escape('1 < 2')}</article>
      <section id="comments"><article>a reader says</article></section><footer>&copy; x</footer>"""
    assert pages.main_text(page) == "Head & line Some bold text here. Ti. 1 < 2"
    plain = "<body><div>" + "<p>long enough to be the text of this page, surely</p>" * 4 + "<p>Ti.</p></div>" + \
        "<div>" + "<a>x</a> " * 30 + "</div>"
    assert pages.main_text(plain).endswith("surely Ti.")
    assert [pages.main_text(x) for x in ("", "<nav>only</nav>")] == ["", ""]


def test_main_text_keeps_all_inside_the_content_region():
    rows = "".join(f"<tr><th>row {i}<td>{i}a</td><td>{i}b</td></tr>" for i in range(12))
    page = "<body><div>" + f"<p>{'word ' * 100}</p>" * 12 + f"<table>{rows}</table>" + f"<p>{'word ' * 100}</p>" * 3 + \
        "<section><ul><li>first</li><li>last</li></ul></section></div><div>" + "<a>x</a> " * 30 + "</div>"
    text = pages.main_text(page)
    assert all(f"row {i} {i}a {i}b" in text for i in range(12))
    assert text.endswith("first last")


@pytest.mark.parametrize("start", [
    '<ul><li class="share">Share<li>Print</ul>', '<table><tr><td class="nav">menu<td>cell</table>',
    '<table><tr class="ad"><td>x<tr><td>y</table>', '<dl><dt class="ad">x<dd>y</dl>',
    '<section><div class="ad">buy</section>', '<div class="ad">buy', "<div><aside>see also</div>"])
def test_skipped_elements_end_without_end_tags(start):
    assert pages.main_text(f"<body>{start}<article><p>The text.</article>") == "The text."
    assert pages.main_text(f"<article>{start}<p>{'The text. ' * 9}</article>").endswith("The text.")


@pytest.mark.parametrize("page", [
    '<article class="post category-newsletter"><p>The text.</article>',
    '<article class="post tag-social"><p>The text.</article><article><p></article>',
    '<div id="page" class="sidebar-right"><div class="sidebar">aside</div><article><p>The text.</article></div>',
    '<div id="page" class="sidebar-right"><div class="sidebar">aside</div><p>The text.</div>',
    '<div class="related"><article><p>The text.</article></div>',
    '<article><p>The text.</article><div class="cookie-notice">we use cookies, and many of them</div>',
    '<div><p>The text.</div><div class="comments"><article>a reader says more than that</article></div>'])
def test_names_never_drop_the_article(page):
    assert pages.main_text(f"<body>{page}") == "The text."


@pytest.mark.parametrize("part", [
    '<section id="navigation-at-sea"><p>By the stars.</p></section>', '<h2 id="social-structure">By the stars.</h2>',
    '<p class="share-price">By the stars.</p>', '<div class="ad-hoc">By the stars.</div>', '<h2 id="comments">By the stars.</h2>'])
def test_names_of_topics_stay(part):
    page = f'<article><p>{"The text. " * 9}</p>{part}<div class="ad-box-2">buy</div></article>'
    assert pages.main_text(page) == "The text. " * 9 + "By the stars."


def test_the_ratio_finds_articles_without_names(data_root, spark):
    """Pages keep their text when nothing but the ratio tells the article from what surrounds it."""
    rows = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("html").limit(60).collect()
    same = total = 0
    for page in filter(None, (r.html for r in rows)):
        plain = re.sub(r"<(/?)(?:article|main)\b", r"<\1div", re.sub(r"(?:class|id|role)=(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", "", page))
        with_names, without = (Counter(pages.main_text(x).split()) for x in (page, plain))
        assert not with_names - without
        same += (with_names & without).total()
        total += without.total()
    assert total - same <= 0.01 * total


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    for made in (licenses.scan(none), packing.pack(none), tokens.token_counts(none), mixing.mix(none),
                 substrings.without_repeats(none), near_duplicates.near_duplicates(none),
                 near_duplicates.first_of_groups(none), search.top_k(vectors, vectors),
                 quality.score(none, trees.fit(np.zeros((0, len(FEATURES))), np.zeros(0)))):
        assert made.count() == 0


def test_checksum_matches_the_ids(docs):
    piece = packing.pack(docs).selectExpr("ids", "crc32(ids) AS sum").first()
    assert piece["sum"] == zlib.crc32(piece["ids"])
