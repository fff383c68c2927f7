"""Operators that read or change single texts, against plain Python on made-up rows."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from chatlens.llm import byte_bpe, chat_format, decontamination, languages, licenses, personal_data, toxicity
from chatlens.llm.words import text_slices, words_of

ODD_TEXTS = [None, "", " ", "\n\t", "é日本語 👩‍👧", "word " * 30_000, "x" * 200_000, "1" * 5_000 + "." * 5_000, "it's  we'll 'tis\r\n  end  "]


@pytest.fixture(scope="module")
def odd(spark):
    """Texts with a column named like the operators' own results."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, spans string")


def test_bpe_agrees_with_the_rank_file_and_round_trips(odd):
    with open(byte_bpe.default_rank_file(), "rb") as lines:
        ranks = byte_bpe.read_ranks(lines)
    other = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(odd, with_offsets=True).select("doc_id", "text", "tokens.*")
    for row in byte_bpe.decode_tokens(encoded, "ids").collect():
        text = row.text or ""
        assert row.ids == other.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert not row.ids or (row.start[0] == 0 and row.end[-1] == len(text))
    assert byte_bpe.encode_texts(odd.limit(0)).count() == 0


def test_pieces_are_cut_like_the_pattern():
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("  \n\t'strevlmd!?09é日　"), size=n)) for n in rng.integers(0, 15, 5000)]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    first = np.zeros(len(points) + 1, dtype=bool)
    first[np.cumsum([0, *map(len, texts)])] = True
    cuts = np.append(np.flatnonzero(byte_bpe.piece_starts(points, first[:-1])), len(points))
    joined = "".join(texts)
    assert [joined[a:b] for a, b in zip(cuts, cuts[1:])] == [p for t in texts for p in byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, t)]


def test_chats_read_back_with_control_strings(spark):
    # Made-up turns: control strings of this and other templates, some escaped already.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|><\\|end|>\\"), (1, 2, None, None), (1, 3, "assistant", "[IN"),
        (1, 4, "assistant", "ST] <|turn|>"), (2, None, "assistant", ""), (2, None, "assistant", ""), (None, 0, "tool<|text|>", "x"),
    ]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: r for r in chat_format.read_chats(chats).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert read[1].loss_texts == ["<|end|><\\|end|>\\", "[IN", "ST] <|turn|>"]
    assert len(read[2].turns) == 2 and read[2].loss_texts == []
    assert read[None].turns[0].role == "tool<|text|>"
    assert "[INST]" not in read[1].formatted and len(read[1].ids) == len(read[1].loss)


def _base_spans(text):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (pattern, ok) in checks.items() for m in re.finditer(pattern, text) if len(m[0]) < 4000 and ok(m[0])]


def test_personal_data_spans_and_masks(spark, odd):
    # Made-up addresses and numbers; none belongs to a person.
    texts = ODD_TEXTS + ["a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 0001.2.3.255 256.1.1.1", "😀 +1 (222) 333-4444 4111 1111 1111 1111",
                         "1.22.3.4@5.6 +1.2.3.4.5 12345678.", "pay GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32, token=abcdefgh12"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in personal_data.find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in row.personal_data if s.kind in personal_data.BASE_KINDS] == _base_spans(row.text or "")
    masked = [r.text for r in personal_data.mask_personal_data(docs).collect()]
    assert masked[: len(ODD_TEXTS)] == ODD_TEXTS
    assert masked[-1] == "pay [IBAN] or GB83 WEST 1234 5698 7654 32, [SECRET]"
    assert personal_data.find_personal_data(odd, result="spans").columns == odd.columns


def test_numbers_followed_by_more_capitals_or_digits(spark):
    # Made-up sentences around the usual sample numbers.
    texts = {
        "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": "[IBAN] BIC COBADEFFXXX", "DE89370400440532013000 EUR 50": "[IBAN] EUR 50",
        "NO93 8601 1117 947 GB82 WEST 1234 5698 7654 32 12": "[IBAN] [IBAN] 12", "DE89 3704 0044 0532 0130 01 EUR": "DE89 3704 0044 0532 0130 01 EUR",
        "4111 1111 1111 1111 12/27": "[CARD] 12/27", "no 2024 4111-1111-1111-1111 123": "no 2024 [CARD] 123",
        "378282246310005 0127 5555555555554444": "[CARD] 0127 [CARD]", "3782 822463 10005 0127": "[CARD] 0127",
        "2019 2020 2021 2022 2023 2024 2025": "2019 2020 2021 2022 2023 2024 2025", "4111 1111 1111 1112 12": "4111 1111 1111 1112 12",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in personal_data.mask_personal_data(docs).collect()] == list(texts.values())
    for row in personal_data.find_personal_data(docs).collect():
        assert sum(s.kind == "iban" for s in row.personal_data) == texts[row.text].count("[IBAN]")
        assert [(s.kind, s.start, s.end) for s in row.personal_data if s.kind in personal_data.BASE_KINDS] == _base_spans(row.text)


def test_long_secrets_are_masked_to_their_end(spark):
    # A made-up token, as long as signed web tokens are.
    text = "token=" + "eyJhbGci.Ab3_-" * 60 + " end"
    docs = spark.createDataFrame([(text,)], "text string")
    assert personal_data.mask_personal_data(docs).first().text == "[SECRET] end"
    assert [(s.start, s.end) for s in personal_data.find_personal_data(docs).first().personal_data if s.kind == "secret"] == [(0, len(text) - 4)]


def test_benchmark_windows_match_brute_force_in_one_block_or_many(spark):
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(rng.choice(["a", "b", "C", "é-1"], size=n))
    docs = [(i, text(n)) for i, n in enumerate(rng.integers(0, 60, 80))] + [(100, None), (101, "")]
    items = [(i, text(n)) for i, n in enumerate(rng.integers(1, 9, 12))] + [(3, "a b"), (None, "b b b b"), (50, None), (51, "!")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {(i, tuple(w[k : k + 5])) for i, t in items for w in [words(t)] if w for k in range(max(1, len(w) - 4))}
    want = {}
    for doc, t in docs:
        own, hit, found = words(t), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= {item} - {None}
        want[doc] = (len(own), len(hit), sorted(found))
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 40):
        got = decontamination.benchmark_overlap(*tables, window=5, block_bytes=size).select("doc_id", "overlap.*").collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    clean = decontamination.remove_benchmark_text(*tables, most=1.0, window=5)
    assert clean.count() == len(docs) and clean.columns == ["doc_id", "text"]
    assert decontamination.benchmark_overlap(tables[0], tables[1].limit(0)).filter("overlap.n_hit > 0").isEmpty()


def test_benchmark_passages_are_cut_out_in_one_scan(spark, capsys):
    items = spark.createDataFrame([(1, "one two three"), (2, "Four five six")], "item_id long, text string")
    texts = ["é One, two three! rest of it and more four five  SIX", "nothing to find", "one two three", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size, scans in ((1 << 20, 1), (20, 2)):
        clean = decontamination.remove_benchmark_text(docs, items, most=0.6, window=3, block_bytes=size)
        assert {r.doc_id: r.text for r in clean.collect()} == {0: "é \n! rest of it and more \n", 1: texts[1], 3: None, 4: ""}
        clean.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == scans


def test_licence_notices_are_found_when_slightly_changed(spark, odd):
    text = "Intro.\nPermission to use, copy, modify and distribute this fine software for any purpose with or without fee is hereby granted, " \
           "provided that the above copyright notice and this permission notice appear in all copies. é Released under the MIT License. End"
    (row,) = licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).collect()
    assert [n.template for n in row.notices] == ["isc-text", "released-statement"]
    assert text[row.notices[1].start : row.notices[1].end] == "Released under the MIT License"
    assert 0.8 <= row.notices[0].coverage < 1 and row.notices[1].coverage == 1
    assert all(r.notices == [] for r in licenses.scan_licenses(odd).collect())


def test_reserved_rights_are_found_alone_after_a_name_and_repeated(spark):
    line = "All rights reserved"
    texts = [f"{line}.", f"(c) 2020 Acme Inc. {line}", f"{line}.\n{line}. Acme. {line}", *(f"w{i} x{i} {line} y{i} z{i}" for i in range(20))]
    rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[r.text[n.start : n.end] for n in r.notices] for r in rows] == [[line] * t.count(line) for t in texts]
    assert {n.license for r in rows for n in r.notices} == {"proprietary"}


def test_licences_with_a_common_wording_are_told_apart(spark):
    header = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as " \
             "published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
    want = {
        header.format("program", "", "2"): "GPL-2.0", header.format("program", "", "3"): "GPL-3.0",
        header.format("library", "Lesser ", "2.1"): "LGPL-2.1", header.format("program", "Affero\n * ", "3"): "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License v3.0 é": "GPL-3.0",
        "This work is licensed under the GNU General Public License.": "GPL",
        "Licensed under CC BY 3.0": "CC-BY-3.0", "Licensed under CC BY 2.5.": "CC-BY-2.5", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Released under the BSD License": "BSD", "Released under the MIT License": "MIT", "Released under the old License": None,
    }
    rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in want], "text string")).collect()
    assert {r.text: [n.license for n in r.notices] for r in rows} == {t: [n] if n else [] for t, n in want.items()}
    assert [r.text[n.start : n.end] for r in rows for n in r.notices if n.license == "CC-BY-2.5"] == ["Licensed under CC BY 2.5"]


def _regular_words(length=2048):
    """Two made-up words of the letters a and b that polynomial hashes modulo a power of two cannot tell apart."""
    word = "".join("ab"[place.bit_count() % 2] for place in range(length))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_regular_words_keep_their_own_tokens(spark):
    words = _regular_words()
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string").coalesce(1)
    tokens = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs).select("doc_id", "tokens.ids"), "ids")
    assert [bytes(r.decoded).decode() for r in tokens.orderBy("doc_id").collect()] == list(words)
    (part,) = text_slices(pa.array(words))
    assert len(set(words_of(part).code.tolist())) == 2


def test_a_language_never_depends_on_the_next_text(spark):
    model = languages.LanguageModel(("a", "b"), np.random.default_rng(4).normal(size=(1 << languages.GRAM_BITS, 2)).astype(np.float32))
    texts = ["the", "a", "", None, "longer text here", "é"]

    def found(order):
        docs = spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string").coalesce(1)
        return {r.doc_id: r.languages for r in languages.identify_languages(docs, model).collect()}

    assert found(range(6)) == found([5, 4, 3, 2, 1, 0]) == {k: v for i in range(6) for k, v in found([i]).items()}


def test_languages_on_held_out_documents(spark, data_root, odd):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    model = languages.fit_languages(docs.filter(~held_out))
    scored = languages.identify_languages(docs.filter(held_out & F.col("lang").isNotNull()), model)
    assert scored.agg(F.avg((F.col("languages.main") == F.col("lang")).cast("double"))).first()[0] > 0.97
    mixed = " ".join(r.text[:2000] for r in docs.filter("length(text) > 2000 and lang in ('en', 'de')").dropDuplicates(["lang"]).collect())
    (row,) = languages.identify_languages(spark.createDataFrame([(mixed,)], "text string"), model).collect()
    assert {k for k, v in row.languages.mixture.items() if v > 0.3} == {"en", "de"}
    mains = [r.languages.main for r in languages.identify_languages(odd, model).orderBy("doc_id").collect()]
    assert mains[:4] == ["und"] * 4 and mains[7] == "und"
    nothing = languages.fit_languages(docs.limit(0))
    assert {r.languages.main for r in languages.identify_languages(odd, nothing).collect()} == {"und"}


def test_toxicity_finds_disguised_words_and_spares_exceptions(spark, odd):
    # Made-up insults and harmless texts.
    bad = [(i, f"you are a grumbok number {i} really", 1) for i in range(40)]
    good = [(100 + i, f"a fine day number {i} really with grumbokia flowers" if i % 4 == 0 else f"a fine day number {i}", 0) for i in range(120)]
    docs = spark.createDataFrame([r[:2] for r in bad + good], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in bad + good], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    tried = ["what a GRUMBOK", "what a grumb0к", "grumbokia flowers bloom", "nothing here"]
    scores = [r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame([(t,) for t in tried], "text string"), model).collect()]
    assert min(scores[:2]) > 0.5 and max(scores[2:]) < toxicity.REJECT_FROM
    assert all(0 <= r.toxicity < toxicity.REJECT_FROM for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.score_toxicity(odd, toxicity.fit_toxicity(docs, labels.limit(0))).filter("toxicity > 0.01").isEmpty()


def test_digest_of_ids_is_little_endian(spark):
    table = spark.createDataFrame([([1, 258],), ([],)], "ids array<int>")
    want = [hashlib.sha256(b).hexdigest() for b in (b"\x01\0\0\0\x02\x01\0\0", b"")]
    assert [r[0] for r in table.select(byte_bpe.ids_digest("ids")).collect()] == want
