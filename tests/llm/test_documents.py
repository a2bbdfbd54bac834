"""Operations on documents against plain Python versions, over small tables that hold odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from deskpulse.llm import decontamination, language, packing, secrets, sharding, simhash, tokens

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lower(text):
    return (text or "").encode().lower().decode()


def made_up_text(rng, words, size):
    return " ".join(rng.choice(words) + rng.choice(["", ",", ".", "!"]) for _ in range(size))


# --- decontamination ---

def contamination(text, items):
    """Words, hit words and item ids by comparing every window with every other."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    words, hit, found = split(lower(text)), set(), set()
    for item, passage in items:
        known = split(lower(passage))
        size = min(10, len(known))
        for window in ([known[i : i + size] for i in range(len(known) - size + 1)] if size else []):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == window:
                    hit.update(range(i, i + size))
                    found.add(item)
    return len(words), len(hit), sorted(map(str, found))


def test_contamination_equals_brute_force(spark, documents, odd):
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "GAMMA", "été", "4", "x", "É", "delta"]
    items = [(i, made_up_text(rng, vocabulary, rng.choice([3, 9, 10, 14, 25]))) for i in range(8)]
    items += [(90, None), (91, ""), (0, items[0][1])]
    texts = [made_up_text(rng, vocabulary, rng.randint(0, 40)) for _ in range(60)]
    texts = [t + " " + rng.choice(items[:8])[1] + " " + t if i % 3 == 0 else t for i, t in enumerate(texts)]
    docs = documents(*enumerate(texts, 100)).union(odd.where("doc_id is null or doc_id < 4"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination_report(docs, benchmark).collect()
    assert len(got) == docs.count()
    by_id = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in got:
        words, hit, found = contamination(by_id[row["doc_id"]], items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(row)[1:] == (words, hit, len(found), digest, hit > 0)
    clean = {i for i, text in by_id.items() if not contamination(text, items)[1]}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == clean
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_passages_are_cut(spark, documents):
    passage = "one two three four five six seven eight nine ten"
    docs = documents((1, f"Before, {passage}. After!"), (2, "nothing, here"), (3, None))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {r["doc_id"]: r["text"] for r in decontamination.cut_passages(docs, benchmark).collect()} == {
        1: "Before, After!", 2: "nothing, here", 3: None,
    }


# --- near duplicates ---

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest id that each id reaches over fingerprints with two or fewer differing bits."""
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("text", [None, "", "a", "a b", "A b\tC\x0bd", "é è\xa0ê x", "a b c " * 40])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_links_join_all_near_fingerprints(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0]
    for start in (prints[0], prints[1], 0):  # chains and crowds of near fingerprints
        near = start
        for _ in range(30):
            near ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints += [near, start ^ 1 << rng.randrange(64)]
    signed = {i: p for i, p in enumerate(dict.fromkeys(prints))}
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in signed.values()], "print long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.fingerprint_links(table).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    at = {p: i for i, p in signed.items()}
    group = dict.fromkeys(signed) | {i: i for i in signed}
    for _ in signed:
        for a, b in links:
            group[at[a]] = group[at[b]] = min(group[at[a]], group[at[b]])
    assert group == components(signed)


def test_near_duplicates_of_odd_rows(odd):
    got = simhash.near_duplicate_groups(odd).collect()
    assert len(got) == odd.count()
    groups = {r["doc_id"]: r["component_id"] for r in got}
    assert groups == {1: 1, 2: 1, 3: 3, None: None, 4: 4, 5: 4}
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 4]
    assert simhash.near_duplicate_groups(odd.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept_whatever_its_ids(documents):
    rng = random.Random(4)
    one, other = (" ".join(f"w{rng.randrange(9999)}" for _ in range(3000)) for _ in range(2))
    print_of_one = simhash.fingerprint(one)
    shorter = (one.split(" ", i)[-1] for i in range(1, 999))
    near = next(t for t in shorter if 0 < (simhash.fingerprint(t) ^ print_of_one).bit_count() <= 2)
    repeated = simhash.drop_near_duplicates(documents((1, one), (1, other), (2, near), (3, other)))
    assert sorted((r["doc_id"], r["text"]) for r in repeated.collect()) == sorted([(1, one), (1, other)])
    without_id = simhash.drop_near_duplicates(documents((None, one), (None, near), (None, other), (None, other)))
    texts = [r["text"] for r in without_id.collect()]
    assert len(texts) == 2 and other in texts


# --- languages ---

def test_languages_are_told_apart(spark, odd):
    rng = random.Random(1)
    sounds = {"aa": "ba be bi lo la", "bb": "kra stru gno ptk", "cc": "ñu ña ção ões"}
    rows = [(i, " ".join("".join(rng.choices(s.split(), k=3)) for _ in range(30)), k) for i in range(200) for k, s in sounds.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.fit_languages(docs.where("doc_id < 150"))
    told = language.identify_languages(docs.where("doc_id >= 150"), models)
    assert told.where("lang = lang_pred and not rejected and score > 0.9").count() == 150
    odd_ones = language.identify_languages(odd, models).where("doc_id < 3").collect()
    assert [(r["lang_pred"], r["score"], r["rejected"]) for r in odd_ones] == [("und", 0.0, True)] * 2
    unknown = language.identify_languages(odd, language.fit_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in unknown.collect()} == {"und"}


def test_a_language_with_few_documents_is_learned(spark):
    rows = [(i, f"ka{chr(97 + i)}o " * 20, f"l{i}") for i in range(9)]
    models = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert models.languages == [lang for _, _, lang in rows]
    assert list(models.identify([text for _, text, _ in rows])["language"]) == models.languages


def test_odd_texts_do_not_open_a_language_to_others(spark):
    rng = random.Random(6)

    def made_up(sounds):
        return " ".join("".join(rng.choices(sounds.split(), k=3)) for _ in range(60))

    sounds = {"aa": "ba be bi lo la", "bb": "kra stru gno ptk"}
    rows = [(i, made_up(s), k) for i in range(400) for k, s in sounds.items()]
    # Deliberately corrupted, made up for the test.
    rows += [(i, made_up(f"{s} qxz wvj"), k) for i in range(400, 403) for k, s in sounds.items()]
    models = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert models.identify([made_up("ñu ña ção ões") for _ in range(20)])["rejected"].all()
    assert not models.identify([made_up(s) for s in sounds.values() for _ in range(20)])["rejected"].any()


def test_chances_of_all_next_characters_sum_to_one():
    grams = language._grams(["the cat sat on the mat", "that hat"])[0]
    model = language.KneserNey.fit(*np.unique(grams, return_counts=True))
    following = grams[7] >> np.uint64(16) << np.uint64(16) | np.arange(1, language._ALPHABET + 1, dtype=np.uint64)
    assert np.exp2(-model.information(following)).sum() == pytest.approx(1)


# --- secrets ---

def test_secrets():
    # All made up for the test.
    text = "é Password: 'hunter22' token=ab AKIA" + "Z9" * 8 + " api_key=" + "0a" * 12 + " AKIASHORT PASSWD=abcdef"
    spans = secrets.secret_spans([text, "", "kein Geheimnis"])
    assert [(text[s:e], kind) for s, e, kind in spans[0]] == [
        ("Password: 'hunter22", "assign"), ("AKIA" + "Z9" * 8, "access"), ("api_key=" + "0a" * 12, "assign"),
        ("0a" * 12, "hex"), ("PASSWD=abcdef", "assign"),
    ]
    assert spans[1:] == [[], []]
    assert secrets.mask(text, spans[0]) == "é <assign>' token=ab <access> <assign> AKIASHORT <assign>"


def test_mandatory_trigrams_miss_no_match():
    assert secrets.trigram_query("[0-9a-f]{24,}") == ()
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == (frozenset({frozenset({"aki", "kia"})}),)
    texts = ["Api-key=abcdefg", "aPi_KeY:abcdefg", "apikey = abcdefg", "SECRET:abcdefg", "passwd=abcdefg"]
    assert [len(s) for s in secrets.secret_spans(texts)] == [0, 1, 1, 1, 1]


def test_masking_keeps_odd_rows(odd):
    masked = secrets.mask_secrets(odd)
    assert masked.columns == odd.columns
    assert sorted(masked.collect(), key=str) == sorted(odd.collect(), key=str)


# --- tokens ---

def test_spliced_counts_equal_whole_ones():
    rng = random.Random(2)
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    parts = ["word ", "  ", "▁", "é", "😀", "\n", "x" * 60, " ", "ing", "<s>", "."]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 400)))
        assert tokens.chunked_count(text, model, chunk=200, overlap=16) == len(model.encode(text))


def test_token_counts_of_odd_rows(odd):
    got = {r["doc_id"]: tuple(r)[1:] for r in tokens.document_tokens(odd, PIECES, 4).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in odd.collect():
        text = row["text"] or ""
        assert got[row["doc_id"]] == (len(text.encode()), len(model.encode(text)), len(model.encode(text)) > 4)


# --- packing ---

def test_packing_holds_every_piece_once(odd):
    tokenizer = Tokenizer.from_file(WORDS)
    got = packing.pack_documents(odd, WORDS, 256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for row in odd.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        cut = [ids[i : i + 256] for i in range(0, len(ids), 256)]
        crc = [zlib.crc32(np.array(c, "<u4").tobytes()) for c in cut]
        assert sorted(set(pieces[row["doc_id"]])) == [(i, i * 256, len(c), k) for i, (c, k) in enumerate(zip(cut, crc, strict=True))]


def test_plan_is_close_to_the_least_number():
    rng = np.random.default_rng(0)
    lengths, counts = np.unique(np.minimum(rng.lognormal(6, 1.2, 40_000).astype(int) + 1, 2048), return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)))
    placed = defaultdict(int)
    for count, inside in plan:
        for length in inside:
            placed[length] += count
    assert placed == dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    assert sum(count for count, _ in plan) <= 1.005 * (lengths * counts).sum() / 2048
    assert packing.plan_sequences({}) == []


def test_words_encode_as_in_whole_texts():
    tokenizer, fast = Tokenizer.from_file(WORDS), packing.WordTokenizer(WORDS)
    for text in ["İx Ǆ ſ ΑΣ, ﬁ. 한국어", "it's 'S ab.'s é..", "a\tb\r\nc  d", "<|endoftext|> x<|ENDOFTEXT|>", "e ́n", "x\x1cy q\x85w"]:
        assert fast.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


# --- shards ---

def test_a_new_shard_only_takes(spark, documents, odd):
    docs = documents(*((i, "x" * (i % 9)) for i in range(10, 4000))).union(odd)
    got = sharding.shard_records(docs, [1, 1, 2], [1, 1, 2, 1]).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        assert r["grown_shard"] in (r["shard"], 3)
        slots[r["shard"]].append(r["slot"])
        homes[r["doc_id"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in homes.values())
    assert len(slots[2]) / len(got) == pytest.approx(0.5, abs=0.04)
