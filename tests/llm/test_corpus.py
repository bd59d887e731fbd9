"""Corpus operators against the tokenizers library, brute force and exact round trips.

All texts with odd signs, control strings or repeats are made up for the tests.
"""

from __future__ import annotations

import hashlib
import pathlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from compare import data_dir
from tracklake.llm import (bpe, chat, duplicates, language, licenses, nearest, packing, repetition,
                           subwords, token_files, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PIECES = ["a", "the", "he", " ", "  ", "\n", "\n\n", "\t", "'s", "é", "<|endoftext|>", "<|", "中文", "\xa0", "\x1c", "\x85",
          "١", "²", "😀", "aaaa", "123", "...", "\r\n", "İ", "ß", "Σ", "\x00", "_"]
ODD = [None, "", " ", "\n", "a", "a" * 5000, "ab " * 3000, " " * 999, "é" * 777]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    return ODD + ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(2000)]


@pytest.fixture(scope="module")
def table(spark, texts):
    """Extra columns have the names that operators use for their own."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long").repartition(5)


def spec(name: str) -> str:
    return subwords.read_tokenizer(subwords.tokenizer_path(name))


def packed(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_automaton_encodes_and_decodes_as_the_library(table, texts):
    library = Tokenizer.from_str(spec("byte_bpe_50k.json"))
    got = {r[0]: tuple(r[1:]) for r in bpe.digest_round_trips(table, spec("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(texts):
        ids = packed(library, text)
        decoded = library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
        assert got[i] == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()), text


def merge_pairs(word: list[str], merges: list[tuple[str, str]]) -> list[str]:
    """Byte-pair merging as it is defined: each merge in turn, from left to right."""
    for pair in merges:
        out = []
        for piece in word:
            if out and (out[-1], piece) == pair:
                out[-1] += piece
            else:
                out.append(piece)
        word = out
    return word


@pytest.mark.parametrize("seed", range(30))
def test_table_has_the_arcs_between_tokens_that_merging_leaves_apart(seed):
    rng, pieces, merges = random.Random(seed), ["a", "b", "c"], []
    while len(merges) < 25:
        pair = tuple(rng.choices(pieces, k=2))
        if "".join(pair) not in pieces:
            merges.append(pair)
            pieces.append("".join(pair))
    automaton = bpe.Automaton({t: i for i, t in enumerate(pieces)}, merges)
    made = [t for t in pieces if merge_pairs(list(t), merges) == [t]]
    for state in made:
        for token in made:
            apart = merge_pairs(list(state + token), merges) == [state, token]
            assert automaton.has_arc(pieces.index(state), pieces.index(token)) == apart, (state, token, merges)


@pytest.mark.parametrize("bits", [1, 7, 8, 11, 16, 17, 31, 32])
def test_bit_packing_gives_any_span_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003)
    data = token_files.pack_bits(ids, bits)
    assert len(data) == -(-len(ids) // 8) * bits
    for start, end in [(0, 1003), (0, 0), (5, 6), (8, 16), (13, 999), (1002, 1003)]:
        assert (token_files.unpack_bits(data, bits, start, end) == ids[start:end]).all()


def test_token_files_hold_all_documents_in_order(spark, table, texts, tmp_path):
    token_files.write_token_files(table, spec("byte_bpe_50k.json"), str(tmp_path / "ids"))
    rows = sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "ids")).collect()))
    library, at = Tokenizer.from_str(spec("byte_bpe_50k.json")), 0
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = packed(library, text) + bytes(4)
        assert rows[i] == (i, at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4


def test_packing_keeps_every_piece_and_fills_sequences(table, texts):
    library = Tokenizer.from_str(spec("word_bpe_49k.json"))
    rows = packing.pack_documents(table, spec("word_bpe_49k.json"), 256).collect()
    want = {}
    for i, text in enumerate(texts):
        ids = packed(library, text) + bytes(4)
        want |= {(i, k // 1024): (k // 4, len(ids[k:k + 1024]) // 4, zlib.crc32(ids[k:k + 1024])) for k in range(0, len(ids), 1024)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_two_pieces_replace_the_smallest():
    # Greedy fills 10 with 6 + 3; 2 + 2 fit the gap of 4 better than 3.
    sequence, offset = packing.pack_lengths(np.array([6, 3, 2, 2]), 10)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]
    assert sorted(offset[[0, 2, 3]]) == [0, 6, 8]


def brute_groups(texts: list[str | None]) -> list[tuple[int, int]]:
    """Set size and smallest linked index of each text, from all pairs."""
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [WORD.findall((t or "").translate(upper)) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label)]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [rng.choices(vocabulary, k=rng.choice([3, 5, 6, 30, 90])) for _ in range(40)]
    common = rng.choices(vocabulary, k=20)
    texts = ODD[:8]
    for i in range(420):  # one group has a third of all texts, at all degrees of similarity
        words = list(base[0] * 3 if i % 3 == 0 else rng.choice(base))
        for _ in range(rng.randint(0, 1 + len(words) // 25)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
        texts.append(" ".join(words + (common if i % 7 == 0 else [])))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = sorted(map(tuple, duplicates.near_duplicates(df).collect()))
    assert [r[1:] for r in got] == brute_groups(texts)
    kept = duplicates.keep_one_of_each(df)
    assert kept.columns == df.columns and kept.count() == len({x for _, x in brute_groups(texts)})


def test_common_shingles_stand_out_from_full_counters():
    counters = np.random.default_rng(1).poisson(1_000_000, 16_384)
    counters[5] += 20_000
    levels = duplicates.level(counters - np.median(counters))
    assert levels[5] > duplicates.level(duplicates.LONG_LIST) >= np.delete(levels, 5).max()


def test_rows_that_share_a_key_are_kept_by_their_text(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcde")
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c), (None, d), (None, d), (None, e), (4, None), (5, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string").repartition(4)
    kept = duplicates.keep_one_of_each(df)
    texts = Counter((r.text or "").removesuffix(" end") for r in kept.collect())
    assert kept.columns == df.columns and texts == {a: 1, b: 1, c: 1, d: 1, e: 1, "": 2}


def brute_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_measures_equal_brute_force(table, texts):
    rows = {r[0]: tuple(r) for r in repetition.quality_measures(table).collect()}
    for i, text in enumerate(texts):
        assert rows[i][1:7] == brute_measures(text), text


def test_quality_rules_drop_repetition_and_keep_prose():
    rng = random.Random(5)
    prose = " ".join(f"w{rng.randrange(5000)}" for _ in range(300))
    passage = " ".join(f"p{i}" for i in range(60))
    assert repetition.measure(prose)[6]
    assert not repetition.measure(f"{prose} {passage} {passage} {passage}")[6]
    assert not repetition.measure("\n".join([prose[:400]] * 3 + [prose]))[6]


def test_languages_are_told_apart_on_held_out_rows(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = language.predict_documents(spark, sf001).join(documents, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "the")], "doc_id long, text string")
    nothing = language.learn_languages(documents.limit(0))
    assert {r.lang_pred for r in language.predict_languages(odd, nothing).collect()} == {"und"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_only_texts_in_learnt_languages_are_kept(spark, scale):
    """The odd texts are made up: random letters, and sentences in languages that the tables lack."""
    documents = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text", "lang")
    model = language.learn_languages(documents.where(~language.is_held_out()), with_limits=True)
    rng = random.Random(3)
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n)) for n in (8, 30, 400, 9000)]
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem."
    dutch = "Alle mensen worden vrij en gelijk in waardigheid en rechten geboren. Zij zijn begiftigd met verstand en geweten."
    odd = spark.createDataFrame([(i, t) for i, t in enumerate([*noise, polish, dutch, polish * 40, None, "", "12 %"])], "doc_id long, text string")
    assert language.keep_identified(odd, model).count() == 0
    fresh = documents.where(language.is_held_out()).where("text is not null")
    short = fresh.selectExpr("doc_id", "substring_index(text, ' ', 12) as text").where("text not rlike '[^\\\\p{L}., ]'")
    for rows in (fresh, short):
        n = rows.count()
        assert n > 20 and language.keep_identified(rows, model).count() >= 0.98 * n


def test_one_filter_answers_for_many_languages():
    grams = {f"l{i:03}": np.random.default_rng(i).integers(0, 1 << 63, 50).astype(np.uint64) for i in range(130)}
    index = language.LanguageFilter(grams)
    for i, name in enumerate(index.languages):
        shares = index.shares(grams[name])
        assert shares[i] == 1 and shares.argmax() == i


def test_notices_are_found_wherever_they_stand(spark):
    filler = " ".join(f"w{i % 91}" for i in range(500)).split()
    rows = []
    for name, notice in licenses.NOTICES.items():
        rows += [(name, " ".join(filler[:at] + [notice.upper()] + filler[at:])) for at in (0, 1, 7, 250, 500)]
    rows += [("", " ".join(filler)), (None, None), ("", "rights reserved"), ("", "")]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert Counter((r.doc_id, r.license) for r in found) == {(n, n): 5 for n in licenses.NOTICES}


def test_usual_license_wordings_are_told_apart():
    gnu = ("/* This {0} is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {1} as published by\n"
           " * the Free Software Foundation, either version {2} of the License, or\n * (at your option) any later version.\n */")
    bsd = """Copyright (c) 2011, A. Holder

        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer."""
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction": {"mit"},
        "This project is licensed under the MIT License - see LICENSE.md": {"mit"},
        "Licensed under the Apache License 2.0": {"apache-2.0"},
        "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance": {"apache-2.0"},
        gnu.format("program", "General Public License", 3): {"gpl-3.0"},
        gnu.format("program", "General Public License", 2): {"gpl-2.0"},
        gnu.format("library", "Lesser General Public License", 2.1): {"lgpl-2.1"},
        gnu.format("program", "Affero General Public License", 3): {"agpl-3.0"},
        "The code is released under the GPL.": {"gpl"},
        bsd: {"bsd"},
        "Text is available under the Creative Commons Attribution-ShareAlike License": {"cc-by-sa"},
        "Photo by A. Holder, CC BY-SA 4.0": {"cc-by-sa-4.0"},
        "Licensed under CC BY-SA": {"cc-by-sa"},
        "Licensed under CC BY-NC-SA 3.0": {"cc-by-nc-sa-3.0"},
        "https://creativecommons.org/licenses/by-nd/4.0/": {"cc-by-nd-4.0"},
        "We compared the license with others, free of charge.": set(),
    }
    index = licenses.NoticeIndex(licenses.standard_templates())
    assert {text: set(index.find(f"Some words before. {text} And some after.")) for text in texts} == texts
    both = "\n".join([gnu.format("program", "General Public License", 3), "word " * 30, gnu.format("library", "Lesser General Public License", 2.1)])
    assert set(index.find(both)) == {"gpl-3.0", "lgpl-2.1"}


def test_whole_license_texts_are_one_license_each():
    index = licenses.NoticeIndex(licenses.standard_templates())
    folder = pathlib.Path(licenses.__file__).parent / "license_texts"
    for file in folder.iterdir():
        words = file.read_text().split()
        del words[50::97]  # an edited copy
        assert set(index.find(" ".join(["before"] * 700 + words + ["after"] * 90))) == {file.stem}


@pytest.mark.parametrize("budget,history", [(1024, 256), (60, 20)])
def test_conversations_come_back_from_their_windows(spark, budget, history):
    rows = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|a<|b<\\\\|<"), (2, 0, "sys\ntem%3C", "x"),
            (2, None, None, None), (3, 0, "system", "only"), (5, 1, "user", "same"), (5, 1, "user", "same")]
    rows += [(4, i, "system" if i == 0 else ["user", "assistant"][i % 2], "word <|x|> " * (i * 7 % 40)) for i in range(50)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, budget, history)
    got = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv in range(1, 6):
        mine = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=order)]
        said = "".join(t for role, t in mine if role == "assistant")
        assert got[conv].n_turns == len(mine)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    plan = chat.read_windows(windows)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("before", [(None, "user"), (0, "critic")])
@pytest.mark.parametrize("at", [0, 20])
def test_every_window_has_the_system_turn(spark, before, at):
    """The turns are made up; some sort before the system turn."""
    rows = [(1, *before, "early"), (1, at, "system", "Be brief.")]
    rows += [(1, i, ["user", "assistant"][i % 2], f"word {i} " * 12) for i in range(1, 50) if i != at]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 200, 50)
    texts = [r.text for r in windows.collect()]
    assert len(texts) > 5 and all(t.count("Be brief.") == 1 for t in texts)
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
    said = "".join(f"{r[2]}\n{r[3]}\n" for r in order)
    assert chat.read_windows(windows).collect()[0].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_archives_give_payloads_back(spark, tmp_path):
    split = "a\r\n\r\nWARC/1.1\r\nb" * 90  # the mark between records, inside a payload
    rows = [(1, "u", split), (2, "u", split), (3, None, None), (4, "x y\n", "é" * 1_300_000), (5, "é", "\r\n\r\n"), (6, "u", "short"), (7, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archive(pages, str(tmp_path / "archive"))
    got = {r.page_id: tuple(r)[1:] for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert got[page] == (len(data), hashlib.sha1(data).hexdigest(), *(("revisit", 2) if page == 1 else ("response", None)))


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    same, other, long = "same " * 300, "other " * 300, "é" * 1_300_000
    rows = [(1, same), (1, other), (2, same), (3, long), (3, long), (3, long[1:] + "x")]
    warc.write_archive(spark.createDataFrame([(i, "u", t) for i, t in rows], "page_id long, url string, html string").repartition(2), str(tmp_path / "archive"))
    got = Counter((r.page_id, r.payload_digest, r.record_type) for r in warc.read_archive(spark, str(tmp_path / "archive")).collect())
    assert got == Counter((i, hashlib.sha1(t.encode()).hexdigest(), "revisit" if (i, t) == (1, same) else "response") for i, t in rows)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(700, 8)) * 9).astype(int)
    vectors[300:500] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, []), (901, None), (902, [5])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest.nearest_by_product(df, F.col("vec_id") % 10 == 0, 20).collect())
    want = []
    for q in range(0, 700, 10):
        scores = vectors @ vectors[q]
        best = [int(i) for i in np.lexsort((np.arange(700), -scores)) if i != q][:20]
        want += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert got == want


def test_empty_tables_have_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for rows in (bpe.digest_round_trips(none, spec("byte_bpe_50k.json")), packing.pack_documents(none, spec("word_bpe_49k.json")),
                 duplicates.near_duplicates(none), repetition.quality_measures(none), licenses.find_notices(none)):
        assert rows.count() == 0
    assert nearest.nearest_by_product(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True), 3).count() == 0


def test_embeddings_are_scaled_and_odd_ones_left_out(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=8).tolist() for _ in range(90)] + [[0.5] * 8] * 30
    vectors[3], vectors[20], vectors[41], vectors[5] = None, [float("nan")] + [0.1] * 7, [float("inf")] + [0.1] * 7, [None] + [0.1] * 7
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 64) for i, v in enumerate(vectors) if i not in (3, 20, 41, 5)}
    want = []
    for q in (0, 40, 60, 80, 100):
        scores = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, n, i, -score) for n, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, nearest.search_embeddings(spark, str(tmp_path)).collect())) == want


@pytest.mark.parametrize("system", [0, 100, 700, 900])
def test_chat_windows_keep_to_their_budget(spark, system):
    """Made-up turns of 60 words after a system turn of any length."""
    rows = [(1, 0, "system", "w " * system)] + [(1, i, "user" if i % 2 else "assistant", "w " * 60) for i in range(1, 60)]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    sizes = [r[0] for r in windows.select(chat.count_tokens(F.col("text"))).collect()]
    assert max(sizes) <= chat.WINDOW_TOKENS
    assert chat.read_windows(windows).first()["n_turns"] == 60


def test_groups_far_from_a_query_are_not_scored():
    rng = np.random.default_rng(2)
    centres = rng.integers(-500, 500, (16, 8))
    vectors = (np.repeat(centres, 256, 0) + rng.integers(-3, 4, (4096, 8))).astype(float)
    block = nearest.group_vectors(np.arange(4096), vectors)
    ids, keys, scores, scored = nearest.search_block(np.arange(0, 4096, 64), vectors[::64], block, 5)
    assert scored < 64 * 4096 / 2
    for q in range(0, 4096, 64):
        others = np.array([i for i in range(4096) if i != q])
        assert keys[ids == q].tolist() == others[np.lexsort((others, -(vectors[others] @ vectors[q])))][:5].tolist()


SEPARATOR = "\r\n\r\nWARC/1.1\r\n"


def test_payloads_that_end_within_a_record_separator_come_back_whole(spark, tmp_path, monkeypatch):
    """Every prefix of the separator at the end of a payload, and at the end of each chunk of a long one."""
    monkeypatch.setattr(warc, "CHUNK_BYTES", 64)
    ends = [SEPARATOR[:n] for n in range(len(SEPARATOR) + 1)]
    pages = ["ab" + e for e in ends] + ["x" * (64 - len(e)) + e + "y" * 70 + e + e for e in ends] + [SEPARATOR * 9, None]
    rows = spark.createDataFrame([(i, "http://a.example/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    warc.write_archive(rows.repartition(3), str(tmp_path / "warc"))
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in warc.read_archive(spark, str(tmp_path / "warc")).collect()}
    assert got == {i: (len(p or ""), hashlib.sha1((p or "").encode()).hexdigest()) for i, p in enumerate(pages)}


def test_spaceless_encoder_keeps_each_word_once():
    encode = subwords.SpacelessEncoder(spec("word_bpe_49k.json"))
    assert encode("plain words, plain words") == encode("Plain words , plain words")
    tables = [t for t in vars(encode).values() if isinstance(t, dict)]
    assert sorted(word for t in tables for word in t) == [",", "Plain", "plain", "words", "words,"]
