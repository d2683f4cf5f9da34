"""Operators on texts against plain versions of what they compute. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripspark.llm import bands, bloom, byte_pairs, exact_copies, languages, mixture, near_copies, near_lines, personal_data, shingles, toxicity, web_archives
from tripspark.session import materialize, scratch_path

WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "ral ten sim lok vun".split()]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def documents(spark, texts):
    """Rows with ids from 0, and columns whose names operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, band int")


def by_id(df, *fields):
    return {r["doc_id"]: tuple(r[f] for f in fields) if len(fields) > 1 else r[fields[0]] for r in df.collect()}


def test_tokens_match_tiktoken_and_decode(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.Ranks(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks.of, special_tokens={})
    texts = ["", None, "a   b \n  c\n\n d ", "don't  I'll 123", "é你好😀" * 30, "a" * 3000, "\x1c\x1d a\x85", " ".join(prose(1, 3000))]
    coded = documents(spark, texts).select("doc_id", byte_pairs.encode(F.col("text")).alias("ids"))
    got = by_id(coded.select("doc_id", "ids", byte_pairs.decode(F.col("ids")).alias("back")), "ids", "back")
    both = documents(spark, texts).select("doc_id", byte_pairs.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    assert by_id(both, "ids", "bytes") == got
    for i, text in enumerate(texts):
        assert got[i] == (known.encode_ordinary(text or ""), (text or "").encode())


def test_each_piece_of_many_texts_merges_once(monkeypatch):
    codec = byte_pairs.Codec(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)))
    parts = [" ", "  ", "\n", "\u00a0", "\u3000", "\x1c", "'s", "\u2014", "\u304b", "12", ".", "ing", "unlikelyword", " unlikelyword", "\u00e9"]
    draw = random.Random(7)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)]
    merged = []
    merge = byte_pairs.merge_pieces
    monkeypatch.setattr(byte_pairs, "merge_pieces", lambda pieces, ranks: merged.extend(pieces.to_pylist()) or merge(pieces, ranks))
    got = codec.encode(pa.array(texts)).to_pylist()
    assert len(merged) == len(set(merged)) == len({piece for text in texts for piece in codec.pieces(text)})

    def plain(piece: bytes) -> list[int]:
        """Merges the leftmost pair of the lowest rank until none is left."""
        found, of = [piece[i : i + 1] for i in range(len(piece))], codec.ranks.of
        while piece not in of and (joint := [(of[a + b], i) for i, (a, b) in enumerate(pairwise(found)) if a + b in of]):
            i = min(joint)[1]
            found[i : i + 2] = [found[i] + found[i + 1]]
        return [of[piece]] if piece in of else [of[x] for x in found]

    assert got == [[x for piece in codec.pieces(text) for x in plain(piece.encode())] for text in texts]


def test_exact_copies_ignore_white_space(spark):
    texts = ["a b", "ab", " a\tb\n", None, "", "  ", "ab c", "x"] + ["same"] * 50
    got = by_id(exact_copies.exact_copies(documents(spark, texts)), "keep_id", "group_size", "kept", "text_sha256")
    assert [got[i][:3] for i in range(8)] == [(2, 3, False), (2, 3, False), (2, 3, True), (5, 3, False), (5, 3, False), (5, 3, True), (6, 1, True), (7, 1, True)]
    assert all(got[i][:3] == (8, 50, i == 8) for i in range(8, 58))
    assert got[7][3] == hashlib.sha256(b"x").hexdigest()


def test_near_copies_follow_links(spark):
    base = prose(2, 400)
    near = base[:200] + ["other"] + base[201:]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(prose(3, 400)), None, "", "two words", "two words", " ".join(base[:150] + prose(4, 250))]
    got = by_id(near_copies.near_copies(documents(spark, texts)), "class_id", "kept")
    assert [got[i][0] for i in range(9)] == [0, 0, 0, 3, 4, 5, 6, 6, 8]
    assert all(kept == (i == name) for i, (name, kept) in got.items())


def test_repeated_lines_go_fuzzy_ones_too(spark):
    line, other = " ".join(prose(5, 30)), " ".join(prose(6, 30))
    fuzzy = line[:60] + "#" + line[61:]
    texts = [f"{line}\n\nfirst", f"{fuzzy}\n{other}", f"{other}\n{other}", None, "", "short\nshort"]
    got = by_id(near_lines.without_repeated_lines(documents(spark, texts)), "text", "removed")
    assert got == {0: (f"{line}\n\nfirst", 0), 1: (other, 1), 2: ("", 2), 3: (None, 0), 4: ("", 0), 5: ("short", 1)}


def test_lines_that_differ_in_the_kind_of_blanks_are_repeats(spark):
    texts = ["one line of words\nno other has this", "one\tline of\x0bwords\r\nnor this one here", "\x0cone line\rof words"]
    got = by_id(near_lines.without_repeated_lines(documents(spark, texts)), "text")
    assert got == {0: texts[0], 1: "nor this one here", 2: ""}


def test_different_lines_with_one_hash_stay(spark, monkeypatch):
    # All lines of equal length get the same hash; only true repeats may go.
    monkeypatch.setattr(near_lines, "line_hash", lambda line: F.length(line).cast("long") * 1000)
    a, b, c = ("".join(x * 40) for x in ("ab", "cd", "ef"))
    got = by_id(near_lines.without_repeated_lines(documents(spark, [f"{a}\n{b}", f"{c}\n{b}", f"{a}\n{a} {b}"])), "text", "removed")
    assert got == {0: (f"{a}\n{b}", 0), 1: (c, 1), 2: (f"{a} {b}", 1)}


def test_texts_that_lose_lines_stay_where_they_are(spark):
    docs = documents(spark, ["a\nb\na", "c", None])
    drops = materialize(spark.createDataFrame([(0, [2])], "doc_id long, drop array<int>"), scratch_path(spark, "drops"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = near_lines.with_drops(docs, drops, "gone")
        assert by_id(joined, "gone") == {0: [2], 1: None, 2: None}
        assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_shared_bands_are_those_of_several_items(spark):
    draw = random.Random(3)
    drawn = [[draw.choice([5, draw.randrange(1 << 29), draw.randrange(256) << 21]) for _ in range(4)] for _ in range(500)]
    items = spark.createDataFrame([(x,) for x in drawn], "bands array<long>").repartition(3)
    counted = {b: n for b in {b for x in drawn for b in x} if (n := sum(x.count(b) for x in drawn)) > 1}
    assert {r.band: r.n for r in bands.shared_bands(items, (1 << 29) - 1).collect()} == counted


def test_similar_sets_in_small_and_large_tiles():
    draw = np.random.default_rng(5)
    tile = np.repeat(np.arange(60), draw.integers(1, 5, 60))
    base = shingles.mixed_bits(np.arange(60 * 30, dtype=np.uint64)).reshape(60, 30)
    sets = [set(base[t][draw.random(30) < 0.93].tolist()) for t in tile]
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    found = shingles.similar_in_tiles(*shingles.distinct(owner, np.array([i for x in sets for i in x], np.uint64)), tile)
    pairs = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if tile[a] == tile[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert set(zip(*(x.tolist() for x in found), strict=True)) == pairs


def test_short_lines_that_differ_in_a_word_are_repeats(spark):
    # Boilerplate made up for the test, 40 to 80 characters long.
    pairs = [
        ("Copyright 2023 Kestrel Press, all rights.", "Copyright 2024 Kestrel Press, all rights."),
        ("Please read our terms before you order in this shop.", "Please read our terms before you order in that shop."),
        ("Sign up for the weekly letter and never miss a story from us.", "Sign up for the daily letter and never miss a story from us."),
        ("This page was last changed in March by the editors of the open harbour almanac.", "This page was last changed in April by the editors of the open harbour almanac."),
    ]
    other = "An unrelated sentence about boats and their owners."
    got = by_id(near_lines.without_repeated_lines(documents(spark, ["\n".join(a for a, _ in pairs), "\n".join([*(b for _, b in pairs), other])])), "text", "removed")
    assert got == {0: ("\n".join(a for a, _ in pairs), 0), 1: (other, 4)}


def test_lines_of_all_lengths_meet_their_variants(spark):
    texts = [" ".join(prose(n, 60))[:n] for n in range(60, 260, 4)]
    changed = [t[: len(t) // 2] + "#" + t[len(t) // 2 + 1 :] for t in texts]
    ruler = ["-" * 30, "-" * 900]
    got = by_id(near_lines.without_repeated_lines(documents(spark, ["\n".join([*texts, ruler[0]]), "\n".join([*changed, ruler[1]])])), "removed")
    assert got == {0: 0, 1: len(texts) + 1}


def test_copies_teach_a_language_no_more_than_one_text(spark):
    rows = [(" ".join(prose(i, 30)), "ab"[i % 2]) for i in range(60)]
    fields = [languages.train(spark.createDataFrame(r, "text string, lang string")) for r in (rows, rows + rows[:1] * 2000)]
    assert fields[0].languages == ["a", "b"] and fields[0].weights.any()
    assert (fields[0].weights == fields[1].weights).all() and (fields[0].transitions == fields[1].transitions).all()


def test_mixture_meets_targets(spark):
    texts = [" ".join(prose(i, 5 + i % 90)) for i in range(900)] + [None, ""]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 == 0, "a").when(F.col("doc_id") % 3 == 1, "b"))
    drawn = mixture.mix_sources(docs, mixture.word_count(F.col("text")))
    assert sorted(drawn.collect()) == sorted(mixture.mix_sources(docs, mixture.word_count(F.col("text"))).collect())
    assert drawn.where("copies not in (0, 1, 2) or (size = 0 and copies > 0)").count() == 0
    sums = drawn.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert sum(r.target for r in sums) == pytest.approx(1.5 * sum(r.size for r in sums))
    assert all(abs(r.taken - r.target) <= 95 and r.target <= 2 * r.size + 1e-6 for r in sums)
    assert mixture.mixed(docs, drawn).columns == docs.columns
    assert mixture.mixed(docs, drawn).count() == drawn.agg(F.sum("copies")).first()[0]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_copies_are_told_without_a_join_for_most_rows(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("text").alias("text"))
    drawn = docs.select("doc_id", F.pmod(F.coalesce("doc_id", F.lit(2)), F.lit(3)).cast("int").alias("copies"))
    numbers = materialize(drawn, scratch_path(spark, "numbers"))
    told = bloom.with_number(docs, "doc_id", numbers, "copies").where("copies is not null")
    assert told.count() > 18_000
    assert told.where("copies != coalesce(doc_id, 2) % 3").isEmpty()
    taken = mixture.mixed(docs, drawn).groupBy("doc_id").count()
    assert taken.where("count != coalesce(doc_id, 2) % 3").isEmpty() and taken.count() == drawn.where("copies > 0").count()


def test_strict_spans_equal_the_plain_patterns(spark):
    texts = ["é😀 a@b.c@d.e.f, ..@x.y-.z", "1.2.3.4.5.6.7.8 300.1.2.3 001.02.3.255", "x" * 20000, "1" * 20000, "+1 (383) 555-6083", "4337-1665-9846-4399", None, "", "4111 1111 1111 1111 now"]
    found = by_id(personal_data.personal_data(documents(spark, texts)), "strict")

    def sound(kind, match):
        number = [int(c) for c in match if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in match.split("."))
        if kind == "card":
            return 13 <= len(number) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(number))) % 10 == 0
        return kind == "email" or 9 <= len(number) <= 15

    for i, text in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if sound(kind, m[0])]
        assert [tuple(s) for s in found[i]] == want


def test_spans_of_the_same_make_are_added(spark):
    draw = random.Random(1)
    phone = lambda plus: f"{plus}({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    texts = [f"call {phone('+1 ')} or write to m{i}@site{i}.org from 10.0.{i % 250}.7 " + " ".join(prose(i, 5)) for i in range(300)]
    got = by_id(personal_data.personal_data(documents(spark, [*texts, "ring (383) 555-6083 now"])), "strict", "added")
    assert got[300][0] == [] and [tuple(s) for s in got[300][1]] == [(3, 5, 19)]
    assert all(not added for i, (_, added) in got.items() if i < 300)


def test_common_spans_without_marks_are_added(spark):
    # Numbers and addresses made up for the test; every third text has them without plus, @ and dot.
    draw = random.Random(2)
    texts, want = [], []
    for i in range(300):
        phone, code = f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}", draw.randrange(10**15, 10**16)
        plain = i % 3 == 0
        mail = f"m{i} (at) site (dot) org" if plain else f"m{i}@site.org"
        phone = phone if plain else f"+1 {phone}"
        texts.append(f"{mail} or {phone} for order {code} of {draw.randrange(10**6, 10**7)}")
        want.append([(0, 0, len(mail)), (3, len(mail) + 4, len(mail) + 4 + len(phone))] if plain else [])
    got = by_id(personal_data.personal_data(documents(spark, texts)), "added")
    assert [[tuple(s) for s in got[i]] for i in range(300)] == want


def test_rare_kinds_are_learned_among_many_numbers(spark):
    # Numbers and addresses made up for the test: 40,000 texts with a short number, eight with an address.
    numbers = spark.range(40_000).select(F.col("id").alias("doc_id"), F.format_string("order %d of today", F.col("id") + 1_000_000).alias("text"))
    addresses = [(i, f"write to m{i}@site.org now") for i in range(40_000, 40_008)] + [(40_008, "write to m7 (at) site (dot) org now")]
    added = personal_data.personal_data(numbers.unionByName(spark.createDataFrame(addresses, "doc_id long, text string"))).where("size(added) > 0")
    assert {i: [tuple(s) for s in spans] for i, spans in by_id(added, "added").items()} == {40_008: [(0, 9, 31)]}


def test_patterns_tell_scopes_apart():
    match = toxicity.Matcher(toxicity.Lexicon.seeded()).patterns
    hit = lambda text: {name for name, weight in zip(toxicity.PATTERNS, match(text), strict=True) if weight}
    assert hit("what an idiot") == {"insult"}
    assert hit("you idiot") == {"targeted_insult"}
    assert hit("this is not stupid") == {"denied"}
    assert hit("someone said idiots live there") == {"reported"}
    assert hit("not now. idiot") == {"insult"}
    assert hit("we will hurt them") == {"threat"}
    assert hit(None) == hit("") == hit("a calm text") == set()


def test_toxicity_learns_new_words(spark):
    texts = [" ".join([*prose(i, 40), "zorgle" if i % 4 == 0 else "plain", *prose(i + 1, 40)]) for i in range(400)]
    docs = documents(spark, [*texts, None, ""]).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    score = toxicity.toxicity(toxicity.train(docs.where("doc_id < 300"), docs), F.col("text"))
    got = by_id(docs.select("doc_id", score.alias("score")), "score")
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert 0 <= got[400] == got[401] < 0.3


def test_toxicity_learns_rare_words_from_many_texts(spark):
    # Words made up for the test, each in 6 of 400 toxic texts.
    rare = "brakk chuzz dwemp fligg glosh jarff krunt plozz skimb trogg vlarn zwick".split()
    toxic = [" ".join([*prose(i, 6), rare[i // 6] if i < 72 else "zorgle"]) for i in range(400)]
    texts = documents(spark, [*toxic, *(" ".join(prose(i, 6)) for i in range(400, 20_000))])
    model = toxicity.train(texts, texts.select("doc_id", (F.col("doc_id") < 400).cast("int").alias("toxic")))
    assert all(model.lexicon.find(word) for word in [*rare, "zorgle"])
    assert not any(model.lexicon.find(word) for word in WORDS)


def test_learned_threats_stay_threats(spark):
    # Texts made up for the test, half of them with a threat of the seed lexicon.
    texts = documents(spark, [" ".join([*prose(i, 20), "destroying" if i % 2 else "plain"]) for i in range(400)])
    model = toxicity.train(texts, texts.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    symbol, weight = model.lexicon.find("destroying")
    assert symbol == toxicity.THREAT and weight > 1


def test_languages_and_switches(spark):
    other = [w[::-1] + "ij" for w in WORDS]
    texts = [" ".join(random.Random(i).choices(WORDS if i % 2 else other, k=60)) for i in range(200)]
    docs = documents(spark, [*texts, None, "", "12 34 !", "½ ² ① Ⅷ"]).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "xa").otherwise("xb"))
    field = languages.train(docs.where("doc_id < 120"))
    got = by_id(docs.select("doc_id", languages.language(field, F.col("text")).alias("l")), "l")
    assert all(got[i].lang == ("xa" if i % 2 else "xb") for i in range(200))
    assert [tuple(got[i]) for i in (200, 201, 202, 203)] == [("und", 0.0)] * 4
    unknown = languages.train(docs.where("false"))
    assert {tuple(r.l) for r in docs.select(languages.language(unknown, F.col("text")).alias("l")).collect()} == {("und", 0.0)}
    assert field.label([" ".join(WORDS[:30] + other[:30])])[0].min() > 0.4


def test_archives_round_trip_and_damage(spark):
    pages = [(1, "http://a/ b\r\nX: y", "p" * 200), (0, None, "p" * 200), (2, "u", None), (3, "u", "short"), (4, "u", "short"), (None, "u", "é" * 90)]
    folder = scratch_path(spark, "archive-test")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in web_archives.read_archives(web_archives.write_archives(table, folder), folder).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in got.items()} == {
        0: (200, "response", None), 1: (200, "revisit", 0), 2: (0, "response", None), 3: (5, "response", None), 4: (5, "response", None), None: (180, "response", None),
    }
    assert got[1].payload_digest == hashlib.sha256(b"p" * 200).hexdigest()
    import gzip

    whole = web_archives.record(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None)
    assert [b[-3:] for _, b in web_archives.read_records(io.BytesIO(gzip.compress(whole) * 3))] == [b"abc"] * 3
    for broken in (gzip.compress(whole)[:-20], gzip.compress(whole.replace(b"abc", b"abd")), gzip.compress(whole[:-2])):
        with pytest.raises(web_archives.ArchiveError):
            list(web_archives.read_records(io.BytesIO(broken)))


@pytest.mark.parametrize(
    "operator", [exact_copies.exact_copies, near_copies.near_copies, near_lines.without_repeated_lines, personal_data.personal_data, lambda docs: mixture.mix_sources(docs.withColumn("source", F.lit("a")), F.lit(1).cast("long"))]
)
def test_empty_tables(spark, operator):
    assert operator(documents(spark, []).limit(0)).count() == 0


def test_rows_that_repeat_an_id(spark):
    docs = documents(spark, ["one two three four five six", None]).unionByName(documents(spark, ["one two three four five six"]))
    docs = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    for operator in (exact_copies.exact_copies, near_copies.near_copies, near_lines.without_repeated_lines, personal_data.personal_data):
        assert operator(docs).count() == 6
