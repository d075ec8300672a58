"""Text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import common, languages, mixing, packing, page_text, quality, secrets, token_counts, token_files, vector_join
from shelfcast.llm.common import components, new_folder
from shelfcast.llm.word_encoder import tokenizer_path, word_encoder

WORD = re.compile("[^\x20\x09-\x0D]+")
#: Null, empty, blank, short, repeated, mixed-script and long texts.
TEXTS = [
    None, "", " \t\n", "one", "One two three", "a b c d e f g h", "A B C d e f g h", "the cat sat\n\nthe cat sat\nthe cat sat on # it",
    "naïve café 😀  don't they're 'S <|endoftext|> X. ½", "line one & two\nline one & two", "x" * 3000, " ".join(f"w{i % 700}" for i in range(9000)),
]
SCHEMA = "doc_id long, text string, source string, lang string, size long, block string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a"][i % 3], "en", 7, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_brute_force(docs, empty):
    for row in quality.apply_rules(docs).where("doc_id is not null").collect():
        text = TEXTS[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(text.count(c) for c in quality.SYMBOLS)
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.kept is False or not row.base_failed
    assert quality.apply_rules(empty).count() == 0


def library_ids(text):
    from tokenizers import Tokenizer

    return np.array([*Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")).encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def test_words_are_encoded_as_the_library_does():
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["Été, là!", "ΟΔΟΣ, İstanbul.", "x², ªº; Жй?", "a\u0301e, o\u0338.", "日本, ñ's.", "é<|endoftext|>é!", "$$$ don't.", "\x85b à\xa0là"]
    for text in texts:
        ids = np.frombuffer(word_encoder(path).encode(text.encode()), "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 1], text


def test_token_files_round_trip(spark, docs, empty):
    folder, path = new_folder(spark, "test"), tokenizer_path("word_bpe_49k.json")
    rows = token_files.read_token_files(token_files.write_token_files(docs, folder, path), folder).collect()
    start = 0
    for row in sorted(rows, key=lambda r: r.start):
        ids = library_ids("no id" if row.doc_id is None else TEXTS[row.doc_id])
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.start)] == [None, 0, 1, 2, 3, 4, 5, 5, *range(6, len(TEXTS))]
    folder = new_folder(spark, "test")
    assert token_files.read_token_files(token_files.write_token_files(empty, folder, path), folder).count() == 0


def test_packing_places_every_piece_once(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    rows, ends = packing.pack(docs, path, capacity=1000).collect(), {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 1000
    ids = {i: library_ids(t) for i, t in enumerate(TEXTS)}
    for row in rows:
        if row.doc_id is not None:
            assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) + len(ids[5]) + len(library_ids("no id"))
    assert packing.pack(empty, path).count() == 0


def test_bins_hold_all_pieces_and_are_few():
    rng = random.Random(3)
    counts = Counter(min(4096, int(rng.expovariate(1 / 700)) + 1) for _ in range(5000))
    used = Counter()
    for run in packing.plan_bins(counts):
        for turn in range(run.pieces):
            used[run.sequence + turn % run.bins] += run.length
    assert sum(used.values()) == sum(n * c for n, c in counts.items()) and max(used.values()) <= 4096
    assert len(used) <= 1.01 * sum(used.values()) / 4096 + 1


def test_prefix_counts_match_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.add_prefix_tokens(docs.where("doc_id < 10"), "doc_id", path).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.prefix_tokens == [len(library.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
    assert token_counts.add_prefix_tokens(empty, "doc_id", path).count() == 0


def test_mix_nears_targets(spark, empty):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, "a", "a", "a", "a", "b", "c"]), rng.randrange(0, 300)) for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame([*rows, (None, "a", None)], "doc_id long, source string, size long"))
    taken = mixed.selectExpr("source", "target", "source_size", "copies", "copies * coalesce(size, 0) taken").toPandas()
    assert taken["copies"].max() <= 3
    for _, source in taken.groupby("source", dropna=False):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 5
        assert source["target"].iloc[0] <= 3 * source["source_size"].iloc[0]
    assert mixing.mix(empty).count() == 0


def test_mix_fills_the_room_of_long_documents(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(mixing, "ROWS_PER_BLOCK", 100)
    rng = random.Random(6)
    rows = [(i, "ab"[i % 2], rng.randrange(2000, 4000) if i % 100 < 2 else rng.randrange(5, 40)) for i in range(2000)]
    frame = spark.createDataFrame([*rows, *[(-1, "a", 30)] * 100], "doc_id long, source string, size long")
    taken = mixing.mix(frame).toPandas()
    assert len(taken) == 2100
    for _, source in taken.groupby("source"):
        gap = source["target"].iloc[0] - (source["copies"] * source["size"]).sum()
        assert 0 <= gap < source[source["copies"] == source["copies"].min()]["size"].min()


def test_mix_takes_part_of_a_group_of_equal_rows(spark):
    """Both sources consist of rows that can't be told apart, and one's target lies within them."""
    rows = [(1, "a", 7)] * 3000 + [(2, "b", 9)] * 1500 + [(3, "a", 0)]
    taken = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(taken) == len(rows)
    for _, source in taken.groupby("source"):
        assert 0 <= source["target"].iloc[0] - (source["copies"] * source["size"]).sum() < source["size"].max()


def test_running_totals_over_groups_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_BLOCK", 50)
    rows = [(None if i % 3 == 0 else i if i % 3 == 1 else 0, i / 3000, i) for i in range(3000)]
    found = common.running_total(spark.createDataFrame(rows, "kind long, u double, n long"), ["kind"], "u", ["u"], "n").toPandas()
    assert len(found) == 3000 and found.loc[found["kind"] > 0, "block"].eq(0).all()
    for _, group in found.sort_values("u").groupby("kind", dropna=False):
        assert (group["before"] == group["n"].cumsum() - group["n"]).all()


def test_longer_documents_have_the_stated_higher_chance(spark):
    """Half of source a's words are wanted once more; its documents have 10 or 1,000 words."""
    rows = [(i, "a", 1000 if i % 101 == 0 else 10) for i in range(20_200)] + [(-1, "b", 1_000_000)]
    taken = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).where("source = 'a'").toPandas()
    wanted = taken["target"].iloc[0] / taken["source_size"].iloc[0]
    part, scores = wanted % 1, {size: size / (2 * (size + mixing.HALF_LENGTH)) for size in (10, 1000)}
    words = taken.groupby("size")["size"].sum()
    usual = sum(scores[n] * words[n] for n in scores) / words.sum()
    for size, copies in taken.groupby("size")["copies"]:
        chance = part * (1 + (1 - part) * (scores[size] - usual))
        assert abs(copies.mean() - wanted // 1 - chance) < 4 * (chance * (1 - chance) / len(copies)) ** 0.5 + 0.01
    assert taken[taken["size"] == 1000]["copies"].mean() > taken[taken["size"] == 10]["copies"].mean()


def jaccard_groups(texts):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(str.maketrans(shingles_upper(), shingles_upper().lower())))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return sets, group


def shingles_upper():
    return "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@pytest.mark.parametrize("most", [12_000, 40])
def test_vector_join_matches_brute_force(spark, empty, monkeypatch, most):
    monkeypatch.setattr(vector_join, "VECTORS_PER_TASK", most)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 12))
    vectors = [(centres[i % 30] + 0.12 * rng.normal(size=12)).tolist() for i in range(150)]
    vectors += [vectors[3], None, [], [0.0] * 12, [float("nan")] * 12, [None, *[1.0] * 11], [float("inf")] * 12, [1.0, 0.0]]
    rows = vector_join.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    unit = np.array(vectors[:151])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(151)
    for _ in range(151):
        group = np.array([group[near].min() for near in linked])
    expected = {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(151)} | {i: (0, i) for i in range(151, len(vectors))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == expected
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_join.near_vectors(none).count() == 0


def test_components_follow_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 200), (300, 200)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {200: 100, 300: 100}


def test_secrets_are_found_and_masked(spark):
    key, number = "AKIA" + "A1B2C3D4E5F6G7H8", "0123456789abcdef01234567"  # made up for the test
    text = f"Password = 'hunter22' then {key} and {number}, token: x"
    assert [(s[2], s[3]) for s in secrets.find_spans(text)] == [(0, "hunter22"), (1, key), (2, number)]
    rows = secrets.redact(spark.createDataFrame([(text,), ("clean words",), (None,), ("",)], "text string")).collect()
    assert [r.text for r in rows] == ["[secret]' then [secret] and [secret], token: x", "clean words", None, ""]


def test_secrets_of_documents_are_counted_by_kind(spark, tmp_path):
    key, number = "AKIA" + "A1B2C3D4E5F6G7H8", "0123456789abcdef01234567"  # made up for the test
    texts = ["clean words", None, key, f"{number} {number}", f"token: hunter22 {key} {number} {number}", f"secret={number}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = secrets.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows] == [(0, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 2), (1, 1, 2), (1, 0, 1)]


def test_formats_are_learned_from_labelled_values():
    rng = random.Random(2)  # credentials made up for the test
    made = ["ab" + "".join(rng.choice("0123456789") for _ in range(8)) + rng.choice("XYZ") * 4 for _ in range(300)]
    formats = secrets.FormatAutomaton(made[:200])
    assert np.mean([formats.likelihood(v) >= formats.threshold for v in made[200:]]) > 0.85
    assert not any(formats.likelihood(v) >= formats.threshold for v in ("someOrdinaryWords12", "X1y2Z3-a4b5", "12345678"))


@pytest.mark.parametrize("form", ["xxxxxxxxxxxxxxxxxxxxxx", "XXXXXXXXXXXXXXXXXXXXXX", "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx"])
def test_unlabelled_keys_of_a_learned_format_are_masked(form):
    rng = random.Random(8)  # keys made up for the test
    letters = "0123456789" + ("ABCDEF" if form.isupper() else "abcdef")
    made = ["".join(rng.choice(letters) if c in "xX" else c for c in form) for _ in range(300)]
    formats = secrets.FormatAutomaton(made[:200])
    masked = [secrets.mask_text(f"see {key} here", formats, "[secret]") == "see [secret] here" for key in made[200:]]
    assert np.mean(masked) > 0.85
    words = "Internationalisation counterrevolutionaries DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT a-long-name-of-several-words"
    assert secrets.mask_text(words, formats, "[secret]") == words


def test_languages_of_held_out_texts(spark, empty):
    stems = {"en": "the and with that from this ing tion", "fr": "les des une dans pour avec eaux ment", "de": "der die und nicht schen keit auf ein"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(stems[lang].split()) for _ in range(40)), lang, "a.example") for i in range(60) for lang in stems]
    rows += [(900, None, None, None), (901, "12 34 !", "en", "a.example"), (902, rows[0][1], "de", None)]
    found = languages.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, host string"), "text", "lang", "host").collect()
    for row in found:
        if row.doc_id < 60:
            assert row.language == row.lang and row.kept
        else:
            assert (row.language, row.kept) == (("en", True) if row.doc_id == 902 else ("und", False))
    assert languages.identify(empty, "text", "lang", "source").count() == 0


def test_main_text_of_pages():
    page = (
        "<html><head><title>x</title><script>var a='</p>'</script></head><body><div class='top menu'><a href=/>Home</a></div>"
        "<article><h1>Fish &amp;  chips</h1><p>First <b>bold<br>words</p><p>Second&nbsp;one is here<ul><li>item</ul></article>"
        "<div id=comments><p>A reader says much more than the article does, at length.</p></div><footer>&copy; us</footer></body>"
    )
    assert page_text.main_text(page) == "Fish & chips\nFirst bold words\nSecond one is here\nitem"
    assert [page_text.main_text(x) for x in (None, "", "plain", "<p>", "<a <b")] == ["", "", "plain", "", "<a <b"]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p class=notice>Cookies<p>The article.", "The article."),
        ("<ul><li class=nav>Home</ul><article>The article.</article>", "The article."),
        ("<ul><li class=nav><p>Home<li>The article.</ul>", "The article."),
        ("<table><tr class=nav><td>Home<tr><td>The article.</table>", "The article."),
        ("<html><head><title>x</title><body><p>The article.", "The article."),
        ("<b><div class=menu></b>Home</div>The article.", "The article."),
        ("<p>One<nav><p>Home</nav>Two", "One\nTwo"),
    ],
)
def test_left_out_end_tags_end_skipped_elements(page, text):
    assert page_text.main_text(page) == text


@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_short_parts_of_an_article_are_kept(holder):
    long = " ".join(["words"] * 50)
    parts = f"<h1>Heading</h1><section>{f'<p>{long}</p>' * 3}</section><section><p>Short.</p></section><ul><li>One<li><a href=x>Two</a></ul><blockquote>Quote</blockquote>"
    links = "<div><a href=a>Home</a> <a href=b>News</a></div>"
    page = f"<body>{links}<{holder}>{parts}</{holder}>{links}</body>"
    assert page_text.main_text(page).split("\n") == ["Heading", long, long, long, "Short.", "One", "Two", "Quote"]
    page = f"<body><div><article>{parts}</article></div><div><article><p>Reply.</p></article></div></body>"
    assert page_text.main_text(page).split("\n")[-2:] == ["Quote", "Reply."]


def test_parts_with_unlucky_names_stay_in_an_article():
    """Names that only contain a word such as share, related or social are no reason to leave article text out."""
    parts = "<h2 id='related-work'>Work</h2><section id='share-prices'><p>Prices rose.</p></section><p class='social-science'>Science.</p><h3 class=comments>Remarks</h3>"
    page = f"<body><article><p>First.</p>{parts}<div class='share'>Post this</div></article></body>"
    assert page_text.main_text(page) == "First.\nWork\nPrices rose.\nScience.\nRemarks"


def test_density_finds_the_text_of_pages_without_an_article():
    """Made-up page: a slogan and a copyright line beside the container of the text."""
    text = "".join(f"<p>Sentence {i} of a text that is long enough to stand out from the rest.</p>" for i in range(9))
    page = f"<body><div><b>We</b> <i>sell</i> <u>more</u></div><div><h1>Title</h1>{text}<p>Short.</p></div><div><i>(c)</i> <b>Shop</b></div></body>"
    lines = page_text.main_text(page).split("\n")
    assert lines[0] == "Title" and lines[-1] == "Short." and len(lines) == 11


@pytest.mark.parametrize("page", ["<div>" * 30_000 + "deep", "<a " * 200_000, "</p>" * 100_000, "<p>" + "<b>" * 30_000 + "deep"])
def test_broken_pages_take_little_time(page):
    start = time.perf_counter()
    page_text.main_text(page)
    assert time.perf_counter() - start < 10


def test_marks_after_letters_that_change_when_lower_cased():
    """A capital I with a dot becomes two characters, and the mark after it joins the second."""
    path = tokenizer_path("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), word_encoder(path)
    for text in ("BELED\u0130YES\u0130.", "\u0130!", "x\u0307, y.", "caf\u00e9."):
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("size", [2, 3, 5, 6])
def test_vectors_of_any_length_are_linked(spark, size):
    draw = np.random.default_rng(size)
    x = draw.normal(size=(400, size))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = {r["vec_id"]: r["n_links"] for r in vector_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [found[i] for i in range(400)] == links.tolist()
