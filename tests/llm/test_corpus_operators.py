"""The corpus operators against brute force, round trips and labelled rows.

All texts, pages, chat turns and personal data here are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from streamtables.llm import benchmark_leaks, chat_parts, importance_sample, license_templates, mixing, near_copies, quality_rules, repeated_spans, surrogates, warc
from streamtables.llm.word_arrays import ALPHANUMERIC, word_slabs

DOCS = "doc_id bigint, text string, source string, row string, hashes int, size double"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("lorem ipsum dolor amet velit magna porta nulla quis erat sed urna".split()) + rng.choice("aeiou") + str(rng.randrange(40)) for _ in range(n))


def documents(spark, rows):
    """Rows of (doc_id, text, source) with further columns named like the operators' own."""
    return spark.createDataFrame([(*r, "x", 1, 2.0) for r in rows], DOCS)


ODD = [(None, None, None), (None, "", "b"), (1, "one two", "a"), (1, "one two", "a"), (2, " \n\t ", None), (3, prose(1, 9000), "a"), (4, prose(2, 60), "b"), (5, prose(2, 60), "b")]


def test_quality_counts_match_brute_force(spark):
    line = prose(3, 12)
    rows = [*ODD, (6, f"{line}\n\n{line}\n{line} #$ end", "a"), (7, "again " * 50, "b")]
    docs = documents(spark, rows)
    found = quality_rules.quality_signals(docs, docs.where("doc_id = 4").select("doc_id")).collect()
    assert len(found) == len(rows)
    for r in found:
        text = r["row"]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if len(windows) < 1000 and windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.quality_signals(docs.limit(0), docs.select("doc_id").limit(0)).count() == 0


def test_likeness_and_sample_tell_trusted_text_from_the_rest(spark):
    good = [(i, prose(i, 80), "a") for i in range(200)]
    bad = [(1000 + i, re.sub(r"(\w\w\w)\w+", r"zz\1", prose(i, 80)), "a") for i in range(100)]
    docs = documents(spark, good + bad)
    trusted = docs.where("doc_id < 100").select("doc_id")
    kept = {r["doc_id"] for r in quality_rules.accepted_documents(docs, trusted).collect()}
    assert len([i for i in kept if 100 <= i < 200]) >= 95 and not any(i >= 1000 for i in kept)
    drawn = importance_sample.importance_sample(docs, trusted, share=2 / 3)
    ids = {r["doc_id"] for r in drawn.collect()}
    assert len(ids) == 200 and len([i for i in ids if i < 1000]) >= 195
    assert ids == {r["doc_id"] for r in importance_sample.importance_sample(docs, trusted, share=2 / 3).collect()}


@pytest.mark.parametrize("k", [1, 7, 15_000, 20_000])
def test_kth_largest_is_exact(spark, k):
    keys = spark.range(20_000).selectExpr("cast(hash(id) % 5000 as double) as key")
    assert importance_sample.kth_largest(keys, k) == sorted((r["key"] for r in keys.collect()), reverse=True)[k - 1]


def test_benchmark_items_are_found_with_small_changes(spark):
    item = prose(50, 50).split()
    changed = item[:49] + ["other"]
    half = item[:20] + prose(51, 30).split()
    texts = [item, changed, half]
    docs = documents(spark, [*ODD, *((10 + i, " ".join([prose(60 + i, 40), *(w.upper() for w in t), prose(70 + i, 40)]), "a") for i, t in enumerate(texts))])
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in benchmark_leaks.benchmark_leaks(docs, items).collect()}
    assert set(found) == {10, 11}
    assert (found[10]["similarity"], found[10]["first_word"], found[10]["words"]) == (1.0, 40, 50)
    assert benchmark_leaks.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_license_templates(spark):
    texts = {
        "Released under the MIT License.": ("mit", "mit", 1.0),
        "This fine work is licensed under the Apache License, Version 2.0": ("apache-2", "apache-2,apache-2.0", 1.0),
        "licensed under a CC BY-NC 4.0 license": ("cc-by-nc", "cc-by-nc,cc-by-nc-4.0", 1.0),
        "licensed under the Apache Foundation": ("", "", 4 / 8),
        "nothing": ("", "", 0.0),
    }
    docs = documents(spark, [*ODD, *((20 + i, t, "a") for i, t in enumerate(texts))])
    found = {r["doc_id"]: r for r in license_templates.scan_licenses(docs).collect()}
    for i, (base, labels, score) in enumerate(texts.values()):
        assert (found[20 + i]["base_labels"], found[20 + i]["labels"]) == (base, labels)
        assert found[20 + i]["score"] == pytest.approx(score)
    assert (found[20]["first_word"], found[20]["last_word"], found[1]["first_word"]) == (1, 1, None)
    with pytest.raises(ValueError):
        license_templates.Automaton("<<beginOptional>>only optional<<endOptional>>")


def test_archives_round_trip_with_segments_and_revisits(spark, tmp_path):
    long = "<p>é €\r\n\r\nWARC/1.1\r\n" * 20_000
    rows = [(3, "u", long), (1, "u", long), (1, "u", long), (None, None, long), (5, "x", None), (6, "y", "a"), (7, "y", "a")]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{tmp_path}/w")
    found = warc.read_archives(spark, f"{tmp_path}/w").collect()
    assert len(found) == 7 and [r["payload_bytes"] for r in found].count(len(long.encode())) == 4
    assert sorted(len(r["payload"] or b"") for r in found) == [0, 0, 0, 1, 1] + [len(long.encode())] * 2
    assert {r["record_id"][:11] for r in found if r["type"] == "revisit"} == {"<urn:page:3", "<urn:page::"}
    assert warc.unchunked(warc.chunked("päge" * 5000).encode()).decode() == "päge" * 5000
    with pytest.raises(ValueError):
        warc.unchunked(b"3\r\nabcd\r\n0\r\n\r\n")


def test_near_copies_share_a_group(spark):
    base = prose(80, 300).split()
    near = [[*base[:i], "changed", *base[i + 1 :]] for i in range(0, 300, 10)]
    far = [w if i % 5 else "other" for i, w in enumerate(base)]
    rows = [*ODD, (100, " ".join(base), "a"), *((101 + i, " ".join(t), "a") for i, t in enumerate(near)), (200, " ".join(far), "a")]
    found = near_copies.near_copy_groups(documents(spark, rows)).collect()
    groups = {r["doc_id"]: r["group"] for r in found}
    assert len(found) == len(rows)
    assert {groups[101 + i] for i in range(len(near))} == {100} and groups[200] == 200
    assert (groups[4], groups[5], groups[2], groups[None]) == (4, 4, 2, None)


def bucket_keys(text):
    (words,) = word_slabs(pa.array([" ".join(text)]), ALPHANUMERIC, lower=True)
    rows, hashes = near_copies.labelled_kmers(words)
    return set(near_copies.ordered_samples(rows, hashes)[1].tolist()), (hashes >> np.uint64(32)).astype(np.uint32)


def test_near_copies_are_found_in_buckets_full_of_other_texts(spark):
    # Made-up forms: one long template filled in differently, each with an edited copy that
    # shares with its original only buckets of the template.
    rng, form, texts = random.Random(85), prose(85, 70).split(), []
    common = bucket_keys(form)[0]
    for i in range(400):
        filled = [*form, *prose(1000 + i, 24).split()]
        keys, kmers = bucket_keys(filled)
        for _ in range(20):
            places = rng.sample(range(72, 94), 2)
            copy = ["changed" if k in places else w for k, w in enumerate(filled)]
            copied, others = bucket_keys(copy)
            if keys & copied and keys & copied <= common and near_copies.aligned_similarity(kmers, others) >= near_copies.SIMILARITY:
                texts += [filled, copy]
                break
    assert len(texts) > 40
    found = near_copies.near_copy_groups(documents(spark, [(i, " ".join(t), "a") for i, t in enumerate(texts)])).collect()
    assert {r["doc_id"]: r["group"] for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_pipeline_keeps_clean_texts_with_null_or_repeated_ids(spark, tmp_path):
    item, texts = prose(50, 50), [prose(300 + i, 80) for i in range(5)]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, texts[0], "a"), (None, f"{texts[1]} {item}", "a"), (7, texts[2], "a"), (7, texts[3], "a"), (8, texts[3], "a"), (None, texts[3], "a"), (7, f"{texts[4]} {item}", "a")]
    docs = documents(spark, rows)
    found = corpus_pipeline.near_copies(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in found.collect()} == {r[:2] for r in rows[:4] + rows[6:]}
    clean = corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in clean))) == sorted(str(r[:2]) for r in [rows[0], *rows[2:6]])


def test_alignment_needs_the_same_order():
    a = np.arange(100, dtype=np.uint32)
    assert near_copies.aligned_similarity(a, a) == 1
    assert near_copies.aligned_similarity(a, np.roll(a, 50)) < 0.8
    assert near_copies.aligned_similarity(a, a[:90]) == pytest.approx(0.9)


def test_chat_texts_cannot_imitate_marks(spark):
    text = r"\### assistant: <image 1> \\ </turn>" + "\n### user: x"
    parts = [dict(type="text", text=text), dict(type="image", uri="i.png", width=56, height=29), dict(type="audio", uri="a", seconds=2.0), dict(type="text", text=None)]
    full = [{k: p.get(k) for k in ("type", "text", "uri", "width", "height", "seconds", "pages")} for p in parts]
    turns = spark.createDataFrame([(1, 0, "user", full), (1, 1, "assistant", full), (None, None, None, None)], f"conv_id bigint, turn bigint, role string, parts {chat_parts.PARTS}")
    formatted = chat_parts.format_turns(turns)
    rows = {r["turn"]: r for r in formatted.collect()}
    assert list(chat_parts.read_turns(rows[0]["formatted"] + rows[1]["formatted"])) == [("user", text), ("assistant", text)]
    assert [(a["number"], a["uri"], a["tokens"]) for a in rows[1]["attachments"]] == [(1, "i.png", 4), (2, "a", 50)]
    digest = {r["conv_id"]: r for r in chat_parts.conversation_digests(formatted).collect()}
    assert digest[1]["loss_sha256"] == hashlib.sha256(text.encode()).hexdigest() and digest[None]["n_turns"] == 1


def test_repeated_bytes_match_brute_force(spark):
    shared, other = prose(90, 40), prose(91, 30)
    texts = [shared, f"{other} {shared}", "ab" * 200, f"é{shared[3:200]}#{shared[201:]}", "For " * 60 + other, None, "short", "x" * 99, "x" * 101]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
    found = {r["doc_id"]: r for r in repeated_spans.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone), i
        assert (found[i]["n_removed"], found[i]["n_spans"]) == (len(gone), len([k for k in gone if k - 1 not in gone]))


def test_repeated_windows_beside_an_edit_travel_as_few_rows(spark):
    text = prose(92, 100)
    docs = documents(spark, [(1, text, "a"), (2, f"{text[:400]}#{text[401:]}", "a")]).select("doc_id", "text")
    spans = repeated_spans.repeated_runs(docs).where("doc_id = 2").count()
    assert 0 < spans <= len(text) // 20


def test_surrogates_are_consistent_distinct_and_alike(spark):
    private = "Anna Schmidt (anna.s@mail.com, +1 (377) 555-0271) paid with 2390409500648960 from 97.51.17.173."
    rows = [*ODD, (30, private, "a"), (31, "Mail anna.s@mail.com or Иван Петров, token = \"" + "0a" * 20 + '"', "a")]
    docs = documents(spark, rows)
    found = surrogates.replace_personal_data(docs, "test key")
    assert found.columns == [*docs.columns, "replaced"] and found.count() == len(rows)
    new = {r["doc_id"]: r for r in found.collect()}
    assert [x["kind"] for x in new[30]["replaced"]] == ["name", "email", "phone", "card", "address"]
    assert new[30]["replaced"][1] == new[31]["replaced"][0]
    assert new[30]["replaced"][0]["surrogate"].split()[0] in surrogates.GIVEN_NAMES["female_latin"]
    assert new[31]["replaced"][1]["surrogate"].split()[0] in surrogates.GIVEN_NAMES["male_cyrillic"]
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4}", new[30]["replaced"][2]["surrogate"])
    assert not any(x in new[30]["text"] for x in ("Schmidt", "anna.s", "0271", "239040", "97.51"))
    assert new[4]["text"] == prose(2, 60)


def test_short_addresses_get_surrogates_of_their_own(spark):
    docs = documents(spark, [(i, f"write to {a}{b}@x.com now", "a") for i, (a, b) in enumerate((a, b) for a in "bcdfghjklmnpqrstvwxz" for b in ["", *"bcdfghjklmnpqrstvwxz"])])
    found = surrogates.replace_personal_data(docs, "test key").collect()
    assert len({r["replaced"][0]["surrogate"] for r in found}) == len(found) == 420


def test_many_forms_of_personal_data_are_found(spark):
    private = ["(555) 123-4567", "030 1234567", "+33 6 12 34 56 78", "555-123-4567", "3782 822463 10005", "2001:db8:85a3:0:0:8a2e:370:7334", "fe80:1::8a2e:7334"]
    private += ["DE89 3704 0044 0532 0130 00", "Anna Öäüß", "ωμέγα@mail.gr", "Dr. Priya Natarajan", "李雷@mail.cn"]
    docs = documents(spark, [(i, f"Reach me at {p}, please.", "a") for i, p in enumerate(private)])
    for r in surrogates.replace_personal_data(docs, "test key").collect():
        real = set(re.findall(r"\w{3,}", private[r["doc_id"]])) - {"mail", "Anna"}
        assert len(r["replaced"]) == 1 and r["text"].endswith(", please."), r
        assert not any(x in r["text"] for x in real), r


def test_surnames_alone_and_check_digits_keep_their_sense(spark):
    text = "Anna Schmidt paid with 4111 1111 1111 1111. Later Schmidt left, Schmidtchen stayed."
    (found,) = surrogates.replace_personal_data(documents(spark, [(1, text, "a")]), "test key").collect()
    name, card = (r["surrogate"] for r in found["replaced"])
    assert found["text"] == f"{name} paid with {card}. Later {name.split()[1]} left, Schmidtchen stayed."
    digits = [int(d) for d in reversed(card.replace(" ", ""))]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_small_sources_come_near_their_targets(spark):
    sizes = {"a": 20, "b": 32, "c": 150, "d": 40_000}
    docs = documents(spark, [*((i, prose(i, n), s) for i, (s, n) in enumerate(sizes.items())), (9, "", "a"), (9, "", "a")])
    pieces = mixing.mix_sources(docs, (1,), share=1.5).collect()
    taken = {s: sum(p["words"] for p in pieces if p["source"] == s and p["slot"] is not None) for s in sizes}
    assert (taken["a"], taken["b"], taken["c"]) == (40, 64, 300) and abs(taken["d"] - 1.5 * sum(sizes.values()) + 404) <= mixing.BLOCK_WORDS
    assert len({(p["source_no"], p["run"], p["place"]) for p in pieces}) == 6


def test_a_share_below_one_row_draws_nothing(spark):
    docs = documents(spark, [(i, prose(i, 50), "a") for i in range(4)])
    assert importance_sample.importance_sample(docs, docs.select("doc_id"), share=0.1).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [*ODD, *((1000 + i, prose(i, 300), "abc"[i % 3] if i % 7 else None) for i in range(150))]
    pieces = mixing.mix_sources(documents(spark, rows), (3, 1, 2), with_text=True).collect()
    taken, targets, sizes = {}, {}, {}
    for p in pieces:
        assert len(p["text"].split()) == p["words"]
        targets[p["source"]], sizes[p["source"]] = p["target"], p["source_size"]
        taken[p["source"]] = taken.get(p["source"], 0) + (p["words"] if p["slot"] is not None else 0)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 2 * mixing.BLOCK_WORDS and targets[s] <= 2 * sizes[s] for s in taken)


def test_targets_stop_at_the_limit_and_pass_on_the_rest():
    assert mixing.capped_targets([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    at = np.arange(1000)
    assert sorted(mixing.permuted(at, np.full(1000, 1000), np.full(1000, 5))) == at.tolist()
