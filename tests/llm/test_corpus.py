"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small rows built here.

All texts are made up for the tests. ODD_TEXTS are the edge cases that every operator must take.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import without_near_duplicates
from sourcemill.llm import language_id, mixing, packing, quality_rules, simhash, token_counts, toxicity
from sourcemill.llm.exact_search import top_k
from sourcemill.llm.main_text import article_text, main_text, trained_tree
from sourcemill.llm.preferences import preference_examples

ODD_TEXTS = [None, "", " \n\t ", "!", "a", "word " * 9000, "same text here", "same text here", "Grüße\x00 an <|endoftext|> alle", " x "]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, row string, words string"


def documents(spark, texts, sources=("a",), langs=(None,)):
    """Rows of the documents table with two further columns, named like what operators use inside."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS, sources=("a", None, "b"), langs=("en", None, "de"))


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENT)


def sentences(syllables, count, seed):
    r = random.Random(seed)
    word = lambda: "".join(r.choice(syllables) for _ in range(r.randint(1, 3)))
    return [" ".join(word() for _ in range(r.randint(15, 60))) + "." for _ in range(count)]


ONE, TWO = "the ing tion er on an re ed".split(), "ein sch ung ver heit und ich der".split()


def test_language_of_unseen_texts(spark):
    texts = [t for pair in zip(sentences(ONE, 60, 1), sentences(TWO, 60, 2)) for t in pair]
    rows = documents(spark, texts, langs=("one", "two"))
    model = language_id.fit_language_model(rows.filter("doc_id < 80"), landmarks_per_language=10)
    found = rows.filter("doc_id >= 80").select("lang", language_id.language(F.col("text"), model).alias("p")).collect()
    assert len(found) == 40 and all(r.p.lang == r.lang and 0 <= r.p.score <= 1 for r in found)


def test_language_of_odd_texts(odd, none):
    for rows in (odd, none):
        model = language_id.fit_language_model(rows)
        found = odd.select("text", language_id.language(F.col("text"), model).alias("p")).collect()
        assert len(found) == len(ODD_TEXTS)
        assert all(r.p.lang == "und" and r.p.score == 0 for r in found if not any(c.isalpha() for c in r.text or ""))


def test_grammar_weighs_the_clause():
    scorer = toxicity.ClauseScorer({"idiot$": 4.0})
    weigh = scorer.clause
    assert weigh("an idiot") == 4.0 and weigh("you are an idiot") == 6.0
    assert weigh("not an idiot") < weigh("he said idiot") < weigh("an idiot") and weigh("idiotic") == 0
    assert weigh("i will kill you") == toxicity.THREAT_WEIGHT and weigh("kill the process") == 0


def test_toxicity_learns_unknown_insults(spark):
    r = random.Random(3)
    texts = sentences(ONE, 400, 4)
    toxic = [i % 5 == 0 for i in range(400)]
    texts = [re.sub(" ", lambda _: r.choice([" ", " ", " zorp" + r.choice(ONE) + " "]), t) if bad else t for t, bad in zip(texts, toxic)]
    rows = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(rows, labels.filter("doc_id < 300"))
    assert any(stem.startswith("zorp") for stem in model.stems)
    scores = {x.doc_id: x.s for x in rows.filter("doc_id >= 300").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert all((s >= 0.5) == toxic[i] for i, s in scores.items())


def test_toxicity_of_odd_texts(spark, odd, none):
    labels = spark.createDataFrame([(0, 1), (4, 0), (4, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    for rows, known in ((odd, labels), (none, labels), (odd, labels.limit(0))):
        model = toxicity.fit_toxicity_model(rows, known)
        scores = [x.s for x in odd.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)


def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_preferences_share_their_first_turns(spark):
    shared = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why?")]
    good = turns(spark, [*shared, (1, 3, "assistant", "because"), (2, 0, "user", None), (None, 0, "user", "x"), (3, None, "user", "y")])
    bad = turns(spark, [*shared, *shared, (1, 3, "assistant", "dunno"), (1, 4, "user", "oh"), (2, 0, "user", None)])
    found = {r.conv_id: r for r in preference_examples(good, bad).collect()}
    assert set(found) == {1, 2, 3}
    assert found[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nwhy?<|end|>\n"
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\n", False), ("because<|end|>\n", True)]
    assert [s.text for s in found[1].rejected if s.learned] == ["dunno<|end|>\n"] and len(found[1].rejected) == 4
    assert found[2].prompt == "<|user|>\n<|end|>\n" and not found[2].chosen and not found[2].rejected
    assert found[3].prompt == "" and len(found[3].chosen) == 2 and not found[3].rejected
    assert preference_examples(good.limit(0), bad.limit(0)).count() == 0


def test_a_long_conversation_has_one_row(spark):
    shared = [(1, i, "user", str(i)) for i in range(3000)]
    found = preference_examples(turns(spark, [*shared, (1, 3000, "assistant", "yes")]), turns(spark, [*shared, (1, 3000, "assistant", "no")])).collect()
    assert len(found) == 1 and found[0].prompt == "".join(f"<|user|>\n{i}<|end|>\n" for i in range(3000))
    assert [[s.text for s in side if s.learned] for side in (found[0].chosen, found[0].rejected)] == [["yes<|end|>\n"], ["no<|end|>\n"]]


def test_language_sample_counts_copies_once(spark):
    rows = spark.range(20_000).selectExpr("id doc_id", "'the same words again' text", "'one' lang")
    other = spark.createDataFrame([(-1, "ein anderer text", "two")], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(rows.union(other), per_language=20_000)
    assert model.landmarks.shape[1] <= 2


def test_mix_tells_repeated_and_missing_ids_apart(spark):
    rows = spark.createDataFrame([(i, " ".join(["w"] * n), s) for s in ("a", "b") for n in range(1, 60) for i in (None, 7)], "doc_id long, text string, source string")
    runs = [sorted(map(str, mixing.mixed(x).select("row.source", "size", "taken", "copies").collect())) for x in (rows, rows.repartition(7))]
    assert runs[0] == runs[1] and len(runs[0]) == 236


def plain_fingerprint(text):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius=3):
    """Union-find over all pairs: the smallest position that links reach."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def test_near_duplicates_match_all_pairs(spark):
    base = sentences(ONE, 12, 5)
    texts = [*ODD_TEXTS, *base, *(t.upper() for t in base), *(" ".join([*(t.split() * 6), "end"]) for t in base), *(" ".join(t.split() * 6) for t in base)]
    found = sorted(simhash.near_duplicates(documents(spark, texts)).collect())
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.print % 2**64 for r in found] == prints
    assert [r.component_id for r in found] == groups(prints)


@pytest.mark.parametrize("group_rows", [4096, 7])
def test_bit_sliced_links_match_all_pairs(spark, group_rows):
    r = random.Random(1)
    bases = [r.getrandbits(64) for _ in range(12)]
    prints = list({b ^ sum(1 << k for k in r.sample(range(64), r.randint(0, 5))) for b in bases for _ in range(20)})
    rows = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)], "node long, print long")
    linked = {x.node: x.component for x in simhash.components(simhash.near_links(rows, 3, group_rows)).collect()}
    assert [linked.get(i, i) for i in range(len(prints))] == groups(prints)


def test_one_document_of_each_group_stays_whatever_its_id(spark, none):
    one, two, three, four, five = sentences(ONE, 5, 15)
    rows = [(None, one), (None, two), (None, two), (7, three), (7, four), (7, four), (8, one), (9, five), (3, five), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(map(tuple, without_near_duplicates(spark, docs, "").collect()))
    assert found == Counter([(8, one), (None, two), (7, three), (7, four), (3, five), (4, "")])
    assert without_near_duplicates(spark, none, "").columns == none.columns


def test_no_documents_have_no_duplicates(none):
    assert simhash.near_duplicates(none).count() == 0


# A made-up page with broken markup.
PAGE = """<html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
<header class=top>Site name</header><div class="cookie-notice">We use cookies on this site and you may agree to that here.</div>
<article><h1>A &lt;b&gt; title</h1><p>First <b>para</b>graph&nbsp;of
 the text.<p>Ok.<script>var x = "</p>";</script><div id="comments"><p>I liked this article very much, thanks for all of it.</div></article>
<form>Your mail: <input></form><footer>&copy; 2020 Example</footer>"""


def test_article_text_of_a_page(spark):
    assert article_text(PAGE, trained_tree()) == "A <b> title First paragraph of the text. Ok."
    found = spark.createDataFrame([(PAGE,), (None,), ("",), ("<",), ("<p",)], "html string").select(main_text(F.col("html")).alias("t")).collect()
    assert [r.t for r in found][:3] == ["A <b> title First paragraph of the text. Ok.", "", ""] and all(r.t is not None for r in found)


def test_article_text_without_an_article_element():
    body = "This paragraph is long enough to be taken for the text of an article, since it has many words and no link at all in it."
    page = f"<div><a href=1>One</a> <a href=2>Two</a></div><div><p>{body}</p><p>{body}</p></div><div><a href=3>Next page</a></div>"
    assert article_text(page, trained_tree()) == f"{body} {body}"


@pytest.mark.parametrize(
    "start",
    [
        '<body class="has-sidebar"><article>',
        '<body id="login"><main role="main" class="nav-open"><article class="post comments-open tags">',
        '<body><div class="page with-sidebar"><article>',
        "<body><svg-icon name=x></svg-icon><button-group></button-group><article>",
    ],
)
def test_names_around_an_article_do_not_hide_it(start):
    body = "This paragraph is long enough to be taken for the text of an article, since it has many words and no link at all in it."
    page = f'{start}<p>{body}</p><svg><text>Icon</text></svg><div class="sidebar"><p>{body}</p></div><p>{body}</p></article></body>'
    assert article_text(page, trained_tree()) == f"{body} {body}"


def plain_measures(text):
    text = text or ""
    parts = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(parts[i : i + 8]) for i in range(len(parts) - 7)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(parts), sum(map(len, parts)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_plain_python(spark, odd, none):
    r = random.Random(6)
    texts = ["\n".join(" ".join(r.choice("a b c# | d").split(" ")[0] for _ in range(r.randint(0, 14))) for _ in range(r.randint(1, 9))) for _ in range(80)]
    texts += ["x " * 7 + "\n" + "one two three four five six seven eight nine ten " * 3]
    for rows in (documents(spark, texts), odd):
        want = {row.doc_id: plain_measures(row.text) for row in rows.collect()}
        for row in quality_rules.quality_report(rows).collect():
            assert tuple(row)[1:6] == want[row.doc_id]
            assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
            assert not (row.kept and row.base_failed)
    assert quality_rules.quality_report(none).count() == 0


def test_failed_lines_go_and_lost_documents_too(spark):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    texts = [good, f"{good}\nAll rights reserved.", "Home | News | Sport | Weather | Contact | About | Help\n" * 2 + good[:90], good.replace(" ", "!! ")]
    left = {r.doc_id: r for r in quality_rules.clean_documents(documents(spark, texts)).collect()}
    assert set(left) == {0, 1} and left[0].text == left[1].text == good and left[1].n_chars == len(good)


GOOD = " ".join(f"word{i}" for i in range(60)) + "."


def left_of(spark, parts):
    """What the quality rules leave of each part, put between two good lines."""
    rows = documents(spark, [f"{GOOD}\n{part}\n{GOOD[::-1]}" for part in parts])
    found = {r.doc_id: r.text for r in quality_rules.clean_documents(rows).collect()}
    return [found[i].removeprefix(GOOD).removesuffix(GOOD[::-1]).strip("\n") for i in range(len(parts))]


def test_menus_and_boilerplate_of_all_languages_go(spark):
    menus = ["Home | About | Contact", "Home • About us • Contact •", "Inicio » Productos » Zapatos", "Accueil\tActualités\tContact", "Start · Shop · Blog", "Need help? | Contact us. | News, views"]
    menus += ["Home\nAbout us\nNews\nContact", "Home\n\nAbout us\n\nNews\n \nContact\n"]
    legal = ["Alle Rechte vorbehalten", "Tous droits réservés.", "TODOS LOS DERECHOS RESERVADOS", "Politique de confidentialité"]
    assert left_of(spark, menus + legal) == [""] * len(menus + legal)
    clean = ["Le film « Amélie » et le livre « Zazie » plaisent", "Les étudiant·e·s motivé·e·s", "A title\nBy Someone", "- flour\n- sugar\n- eggs\n- milk", "Berlin\t3.7\t1.2"]
    assert left_of(spark, clean) == clean
    names = [f"Entry{i}" for i in range(50_000)]
    rows = documents(spark, ["\n".join(names), " | ".join(names), "\n".join([*names[:9], GOOD])])
    assert [(r.doc_id, r.text) for r in quality_rules.clean_documents(rows).collect()] == [(2, GOOD)]


def test_clean_lines_with_symbols_or_phrases_stay(spark):
    clean = ["### Methods", "Tickets cost $5, $7 or $9", "She hoped to read more novels that summer", "**Note** the **second** and *third* word"]
    clean += ["Growth was 5 %, 7% and 9% in R&D", "They had to log in twice before the old machine answered"]
    assert left_of(spark, clean) == clean
    failed = ["Read more", "Click here to subscribe now", "© 2020 Example Widgets International. All rights reserved.", "Please enable JavaScript to view this page"]
    failed += ["*** $$$ ###", "some*** words$$$ like%%% these&&& here###", "What?? No!! Never!!", "By using this site you accept our cookie policy."]
    assert left_of(spark, failed) == [""] * len(failed)


def test_search_matches_all_products(spark):
    r = np.random.default_rng(8)
    rows = [(i, r.normal(size=6).tolist()) for i in range(400)] + [(1000, [0.0] * 6), (1100, [0.5] * 6), (1101, [0.5] * 6), (1102, [0.5] * 6)]
    bad = [(2000, None), (2100, [1.0, None]), (2200, [float("nan")] * 6), (2300, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<float>").repartition(3)
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    for block in (2048, 2):
        found = top_k(table, table.filter("vec_id % 100 = 0"), query_block=block).collect()
        assert sorted(map(tuple, found)) == sorted(want)
    assert top_k(table.limit(0), table).count() == 0 and top_k(table, table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_give_back_every_document(spark, tokenizer, none):
    texts = [*ODD_TEXTS, *sentences(ONE, 150, 9)]
    pieces = packing.packed(documents(spark, texts).repartition(2), longest=128, pool_tokens=3000).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found[p.doc_id]) and p.length == len(p.ids) // 4
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    assert found == {i: token_ids(tokenizer, t) + [1] for i, t in enumerate(texts)}
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 128
    assert packing.packed(none).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset, number = packing.best_fit(np.array([60, 50, 40, 45, 5]), 100)
    assert number == 2 and sequence.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 60, 50, 95]


def test_edited_counts_match_a_new_count(spark, tokenizer, none):
    r = random.Random(10)
    texts = [*ODD_TEXTS, *(t + "\n" + t for t in sentences(ONE, 60, 11))]
    parts = ["", " ", "x", "a b\nc ", "tion.", None]
    edits = [[(r.choice([None, r.randint(-3, 700)]), r.choice([None, 0, 3, 40, 500]), r.choice(parts)) for _ in range(r.randint(0, 5))] for _ in texts]
    edits[0] = None
    rows = spark.createDataFrame([(i, t, e) for i, (t, e) in enumerate(zip(texts, edits))], "doc_id long, text string, edits array<struct<start: long, deleted: long, inserted: string>>")
    for row in token_counts.edited_token_counts(rows).collect():
        text = texts[row.doc_id] or ""
        assert row.tokens_before == len(token_ids(tokenizer, text))
        for start, deleted, inserted in edits[row.doc_id] or []:
            if start is not None:
                start = min(max(0, start), len(text))
                text = text[:start] + (inserted or "") + text[start + (deleted or 0) :]
        assert (row.tokens_after, row.chars_after) == (len(token_ids(tokenizer, text)), len(text))
    assert token_counts.edited_token_counts(none.withColumn("edits", F.lit(None))).count() == 0


def shared_out(sizes, weights):
    """Targets by repeated sharing: whoever is above three times its size stops there."""
    full = set()
    while True:
        rest = sum(sizes) - sum(3 * sizes[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        goal = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        above = {i for i in free if goal[i] > 3 * sizes[i]}
        if not above:
            return [3 * sizes[i] if i in full else goal[i] for i in range(len(sizes))]
        full |= above


def test_mix_meets_every_target(spark, odd, none):
    texts = sentences(ONE, 300, 12)
    r = random.Random(13)
    sources = [r.choice(["a"] * 30 + ["b", "c", "", None, "d", "d"]) for _ in texts]
    for rows in (documents(spark, texts, sources=sources), odd):
        found = mixing.mixed(rows, shards=4, block_documents=20).select("row.source", "*").collect()
        assert len(found) == rows.count()
        names = sorted({x.source for x in found}, key=lambda s: (s is None, s or ""))
        sizes = [sum(x["size"] for x in found if x.source == s) for s in names]
        for name, size, target in zip(names, sizes, shared_out(sizes, [1 + i % 3 for i in range(len(names))])):
            own = [x for x in found if x.source == name]
            assert all(abs(x.target - target) < 0.01 and x.source_size == size and x.taken <= 3 * x["size"] for x in own)
            assert abs(sum(x.taken for x in own) - target) <= 1
        assert all(len(x.copies) == -(-x.taken // x["size"]) if x["size"] else not x.copies for x in found)
        assert {c.shard for x in found for c in x.copies} <= {0, 1, 2, 3}
    assert mixing.mixed(none).count() == 0 and mixing.mixed_documents(odd).columns == odd.columns


def test_mixed_documents_lie_in_random_order(spark):
    texts = sentences(ONE, 400, 14)
    rows = documents(spark, texts, sources=["a", "b", "c", "d"])
    for shards in (2, 8):
        found = mixing.mixed_documents(rows, shards=shards).withColumn("part", F.spark_partition_id()).collect()
        plan = {x.row.doc_id: x for x in mixing.mixed(rows, shards=shards).collect()}
        copies = Counter(x.doc_id for x in found)
        assert copies == Counter({i: n for i, x in plan.items() if (n := round(x.taken / x["size"]))}) and max(copies.values()) > 1
        pairs = [(one, two) for one, two in zip(found, found[1:]) if one.part == two.part]
        assert sum(one.source == two.source for one, two in pairs) < 0.5 * len(pairs)
        assert sum(one.doc_id == two.doc_id for one, two in pairs) < 0.05 * len(pairs)
        parts_each = -(-4 // shards)
        for x in found:
            assert x.part // parts_each in {c.shard for c in plan[x.doc_id].copies}


def test_shards_split_every_quota(spark):
    quotas = {"=a": 37, "=b": 5, "": 0, "=c": 1}
    rows = mixing.shard_quotas(spark.createDataFrame(list(quotas.items()), "source_key string, draws long"), 8).collect()
    ends = {r.source_key: r.ends for r in rows}
    assert {k: e[-1] for k, e in ends.items()} == quotas and all(e == sorted(e) and len(e) == 8 for e in ends.values())
    shares = np.diff([0, *(sum(e[i] for e in ends.values()) for i in range(8))])
    assert shares.max() - shares.min() <= 2
