"""Each text operator against a plain statement of its result, on small made-up rows with odd ones among them."""

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from basketlens.llm import (
    decontamination,
    language_model,
    main_text,
    near_duplicates,
    packing,
    quality,
    repeated_text,
    secrets,
    token_store,
)
from basketlens.llm.tokens import default_tokenizer, encoder

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, quality string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghiklmnoprstuv", k=draw.randint(2, 8))) for _ in range(n)]


A, B, C = prose(1, 300), prose(2, 200), prose(3, 80)
NEAR = [*A[:150], "changed", *A[151:]]
TEXTS = [
    " ".join(A), " ".join(A), " ".join(NEAR), " ".join(B), " ".join([*C, *B[50:130]]), None, "", " ", "É one\t two\n\n one  ",
    " ".join(prose(9, 60) * 3), " ".join(prose(5, 4000)), "same " * 120, "line of words here\n" * 30, "a 😀 b\x00c   d",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with repeats, near copies, shared passages, nulls and empty ones; two columns clash with inner names."""
    rows = [(i, t, "en", None, None if t is None else len(t), "w", "q") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


def test_contamination_equals_window_search(spark, docs):
    items = {7: " ".join(A[20:45]), 8: " ".join(B[60:69]), 10: "Two ONE", 11: "", 12: None, 13: " ".join(A[20:45])}
    got = decontamination.mark_contamination(docs, spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in got.collect():
        text, hit, found = words(row.text), set(), set()
        for number, item in items.items():
            item = words(item)
            n = min(10, len(item))
            windows = {tuple(item[j:j + n]) for j in range(len(item) - n + 1)} if n else set()
            for j in range(len(text) - n + 1):
                if tuple(text[j:j + n]) in windows:
                    hit |= set(range(j, j + n))
                    found.add(str(number))
        assert (row.contamination.n_words, row.contamination.n_hit, row.contamination["items"]) == (len(text), len(hit), sorted(found))


def test_repeated_text_equals_string_search(docs):
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        own = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(own) if s in seen for k in range(j, j + 50)}
        seen |= set(own)
        expected[i] = (len(data), bytes(b for k, b in enumerate(data) if k not in gone))
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == expected


def test_near_copies_share_a_class(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.classify_documents(docs).collect()}
    assert classes == {i: 0 if i < 3 else 5 if i in (6, 7) else i for i in range(len(TEXTS))}


def test_copy_with_a_paragraph_repeated_is_near(spark):
    text = prose(40, 304)
    rows = [(1, " ".join(text)), (2, " ".join([*text[:134], *text[100:134] * 9, *text[134:]]))]
    classes = near_duplicates.classify_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [r.class_id for r in classes.collect()] == [1, 1]


def test_near_copies_among_pages_of_one_template_equal_brute_force(spark):
    """Every page shares most words with all others, yet only the planted pairs are near copies."""
    template = prose(50, 170)
    texts = []
    for k in range(150):
        own = prose(100 + k, 24)
        texts.append([*template, *own])
        if k % 3 == 0:
            changed = [*own[:24 - k % 7], *prose(900 + k, k % 7)]
            texts.append([*template[:80], "other", *template[81:], *changed])
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    least = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                a, b = sorted((least[i], least[j]))
                least = [a if x == b else x for x in least]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    classes = near_duplicates.classify_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert 1 < len(set(least)) < len(texts)
    assert {r.doc_id: r.class_id for r in classes.collect()} == dict(enumerate(least))


def test_different_texts_under_null_and_repeated_ids_are_kept(spark):
    texts = [" ".join(prose(seed, 60)) for seed in range(20, 32)]
    rows = [(None if i < 6 else 7, t) for i, t in enumerate(texts)] * 2
    kept = near_duplicates.keep_one_of_each_class(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_secrets_are_confirmed_by_structure():
    # Made-up credentials: a signed token, a key in DER form and look-alikes of both.
    token = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxIn0.c2ln"
    number = bytes([2, 1, 0])
    key = (bytes([0x30, 60]) + number * 9 + bytes([4, 31]) + bytes(31)).hex()
    text = f"é Password: 'hunter22' AKIA{'A1' * 8} {token} eyJ4.eyJ4.x token=ab {key.upper()} {'ab' * 12} {'F' * 80}"
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.find_secrets(text)]
    assert [f for f in found if f[0] != "hex"] == [
        ("assign", "Password: 'hunter22"), ("access", "AKIA" + "A1" * 8), ("token", token), ("key", key.upper())]
    assert ("hex", "ab" * 12) in found
    assert "hunter22" not in secrets.mask_secrets(text) and secrets.mask_secrets("clean") == "clean"


@pytest.mark.parametrize("end", [".", "...", ". Next", ".\n"])
def test_signed_token_may_end_a_sentence(end):
    token = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxIn0.c2ln"  # made up for this test
    assert secrets.mask_secrets(f"Use {token}{end}") == f"Use [secret]{end}"
    assert secrets.mask_secrets(f"Use {token}.more{end}") == f"Use {token}.more{end}"


@pytest.mark.parametrize("line_break", ["\n", "\\n", "\\r\\n", "\\\\n"])
def test_private_key_may_have_escaped_line_breaks(line_break):
    # A made-up key: the DER form of nine numbers and some zeros.
    body = base64.b64encode(bytes([0x30, 60]) + bytes([2, 1, 0]) * 9 + bytes([4, 31]) + bytes(31)).decode()
    key = line_break.join(["-----BEGIN PRIVATE KEY-----", body[:30], body[30:60], body[60:], "-----END PRIVATE KEY-----"])
    assert secrets.mask_secrets(f'{{"key": "{key}"}}') == '{"key": "[secret]"}'


def test_main_text_leaves_out_what_surrounds_it():
    story = "A story that goes on for a while, so that it reads like a paragraph of an article &amp; more."
    page = (f"<nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>{story}<p>Short\n <b>end</b><aside><p>{story}</p></aside>"
            f"<script>x<y</script></article><div class='comments'><p>{story}</p></div><footer>{story}")
    assert main_text.main_text(page, main_text.trained_model()) == f"Title\n{story.replace('&amp;', '&')}\nShort end"
    assert main_text.main_text("", main_text.trained_model()) == ""


def test_language_model_base_and_gain(docs):
    rows = language_model.score_documents(docs).collect()
    tokens = {i: language_model.tokens_of(t or "") for i, t in enumerate(TEXTS)}
    seen = [w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws]
    for row in rows:
        base = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in tokens[row.doc_id][:5000])
        assert row.base_score == pytest.approx(base) and row.n_tokens == len(tokens[row.doc_id])
        assert row.train_tokens == len(seen) and row.score < 0
    assert len(rows) == len(TEXTS)


@pytest.mark.parametrize("frequent", [50_000, 1_700])
def test_uncommon_words_take_the_class_of_their_neighbours(spark, frequent):
    """Words that end alike and are too uncommon to be exchanged, known to every task or joined."""
    names, deeds = ([f"{kind}{i}an" for i in range(60)] for kind in "nd")
    fits = [("the {} sleeps", names), ("we {} it", deeds)]
    texts = [" ".join(f"filler{i}" for i in range(1_600))] * 6
    texts += [" ".join(form.format(w) for w in [*words, *[common] * 30]) for (form, words), common in zip(fits, ("cat", "see"))] * 4
    probes = [form.format(words[7]) for form, _ in fits for words in (names, deeds)] + ["the nameless{} sleeps"]
    held_out = [i for i in range(1_000, 1_200) if language_model.is_held_out(i)][:len(probes)]
    trained = [i for i in range(1_000) if not language_model.is_held_out(i)][:len(texts)]
    table = spark.createDataFrame([*zip(trained, texts), *zip(held_out, probes)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in language_model.score_documents(table, frequent).collect()}
    assert len(rows) == len(table.collect()) and [rows[i].n_known for i in held_out] == [4, 4, 4, 4, 3]
    name, wrong_deed, wrong_name, deed, _ = (rows[i].score for i in held_out)
    assert name > wrong_deed + 1 and deed > wrong_name + 1


def test_pieces_are_whole_and_gapless(docs):
    words = encoder(default_tokenizer())
    rows = packing.pack_documents(docs, default_tokenizer(), window=64).collect()
    for i, text in enumerate(TEXTS):
        ids = np.r_[np.frombuffer(words.encode([text or ""])[0], "<u4"), 0].astype("<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == list(np.cumsum([0, *[r.length for r in own]])[:-1])
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_quality_counts_repeats(docs):
    got = {r.doc_id: r.quality for r in quality.judge_quality(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        covered = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(j, j + 3)} if len(words) < 1000 else set()
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
    assert got[0].kept and got[3].kept and not got[5].kept and not got[11].kept and not got[9].kept


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1000).astype("<u4")
    packed = token_store.pack_ids(ids, bits)
    assert len(packed) == 125 * bits
    assert (token_store.unpack_ids(packed, bits, 0, 1000) == ids).all()
    assert (token_store.unpack_ids(packed, bits, 333, 5) == ids[333:338]).all()


def test_token_store_reads_back_in_order(spark, docs, tmp_path):
    token_store.write_token_store(docs, f"{tmp_path}/store", default_tokenizer())
    rows = sorted(token_store.document_checksums(token_store.read_token_store(spark, f"{tmp_path}/store")).collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = encoder(default_tokenizer()).encode([text or ""])[0] + np.array([2], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_stages_keep_columns_and_empty_tables(spark, docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, " ".join(B[:30]))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        kept = spark.read.parquet(f"{tmp_path}/{number}")
        assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 4, 10}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_digest_of_no_spans(docs):
    row = secrets.scan_secrets(docs.where("doc_id = 6")).first()
    assert (row.base_sha256, row.spans) == (hashlib.sha256(b"").hexdigest(), "")


STORY = "Plain words of a made-up story that go on for a while and tell what happened to the people there. " * 2


@pytest.mark.parametrize(("page", "text"), [
    (f'<div data-y="12.5"><p>{STORY}</p></div>', STORY.strip()),
    (f'<form action="/s?y=abc"><p>a</p></form><article><p>{STORY}</p></article>', STORY.strip()),
    (f"<article><p title=it's>One.</p><p title='a > b'>{STORY}</p></article>", f"One.\n{STORY.strip()}"),
    (f'<div class="x1"><p>{STORY}</p><p>{STORY}</p></div><div class="x3"><p>© 2024 The Shop. All rights reserved.</p></div>'
     '<div class="gdpr-bar"><p>We use cookies to make this site work.</p></div>', f"{STORY.strip()}\n{STORY.strip()}"),
    (f"<article><h1>On cookies</h1><p>{STORY} They ate cookies.</p><p>All rights reserved.</p></article>",
     f"On cookies\n{STORY} They ate cookies.\nAll rights reserved.".replace("  ", " ")),
])
def test_main_text_of_unusual_markup(page, text):
    assert main_text.main_text(f"<html><body>{page}</body></html>", main_text.trained_model()) == text
