"""Corpus operators against plain Python versions, on small texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm import boilerplate, chat, decontamination, exact_copies, language, licences, packing, quality
from ledgerline.llm import repeated_passages, similar_texts
from ledgerline.llm.tokens import RANKS_FILE, encoder, encoding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]


def text(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, blanks, a long text, repeated ids."""
    base, passage = text(120), text(30)
    made = [base, base.replace(" ", "\n", 3), None, "", " \t", "x", "É x", text(3), text(3), text(9000)]
    for _ in range(75):
        words = base.split()
        for _ in range(RANDOM.choice([0, 1, 2, 3, 5, 8])):
            words[RANDOM.randrange(120)] = RANDOM.choice(VOCABULARY)
        made.append(" ".join(words))
    made += [f"{text(20)} {passage}\n{text(20)}" for _ in range(8)] + [text(n) for n in range(1, 14)]
    return [*enumerate(made), (0, base)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, window string, n int")


def test_repeated_passages(docs, rows):
    first, want = {}, []
    for i, t in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for p in range(len(words) - 12):
            if first.setdefault(tuple(words[p : p + 13]), i) < i:
                gone[p : p + 13] = [True] * 13
        want.append((i, " ".join(w for w, g in zip(words, gone, strict=True) if not g), len(words), sum(gone)))
    got = repeated_passages.remove_repeated_passages(docs)
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(want)


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups["".join(WORD.findall(t or ""))].append((-len(t or ""), i))
    want = sorted((i, min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g)
    got = exact_copies.exact_copies(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    left = exact_copies.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_similar_groups(docs, rows):
    sets = {}
    for i, t in rows:
        words = WORD.findall((t or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    got = {tuple(r) for r in similar_texts.similar_groups(docs).collect()}
    assert got == {(i, len(sets[i]), group[i]) for i in sets}


def test_members_are_compared_with_every_text_of_their_pivot(spark):
    one, other, third = text(40), text(40), text(40)
    # the same text but for its last word
    near = lambda t: f"{t.rsplit(' ', 1)[0]} changed"
    rows = [(1, one), (1, other), (2, third), (5, near(one)), (6, near(other)), (7, near(third)), (8, one), (9, other)]
    groups = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    links = sorted({(r.doc_id, r.component_id) for r in groups if r.doc_id != r.component_id})
    assert links == [(5, 1), (6, 1), (7, 2), (8, 1), (9, 1)]


def test_subsets_and_prefixes_cover_every_link():
    for n in range(1, 15):
        for m in range(n, 20):
            if 100 * n >= 80 * m:
                assert similar_texts.needed(n, m) in similar_texts.subset_sizes(n, m) & similar_texts.subset_sizes(m, m)


def test_benchmark_passages(spark):
    item, clean = text(30), text(200)
    changed = item.split()
    changed[-1] = "other"
    leaks = [f"{text(50)} {item.upper()}! {text(9)}", f"{text(7)} {' '.join(changed)} {text(50)}", item]
    docs = spark.createDataFrame(list(enumerate([*leaks, clean, None, "", item[:60]])), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "one two"), (4, text(40))], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(0, 1, 50), (1, 1, 7), (2, 1, 0)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 4, 5, 6}
    assert decontamination.benchmark_passages(docs, items.limit(0)).count() == 0


def test_benchmark_recall_at_the_least_similarity(spark):
    """Items with changed words, many barely similar enough, against all windows."""
    items = [text(40) for _ in range(150)]
    docs = []
    for item in items:
        changed = item.split()
        for at in RANDOM.choice([(0,), (39,), (1,), (2,), (0, 39), (3,), (20,)]):
            changed[at] = "other"
        docs.append(f"{text(12)} {' '.join(changed)} {text(12)}")

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = set()
    for i, doc in enumerate(docs):
        words = doc.split()
        for j, item in enumerate(items):
            right = shingles(item.split())
            if any(
                len(left & right) >= 0.8 * len(left | right)
                for left in (shingles(words[at : at + 40]) for at in range(len(words) - 39))
            ):
                want.add((i, j))
    tables = [spark.createDataFrame(list(enumerate(t)), f"{k} long, text string") for k, t in (("doc_id", docs), ("item_id", items))]
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(*tables).collect()}
    assert got <= want and len(got) >= 0.95 * len(want) and len(want) > 100


def test_rows_without_or_with_repeated_ids_are_decided_by_their_text(spark):
    item = text(30)
    given = [(None, f"{text(9)} {item}"), (None, text(40)), (7, item), (7, text(40)), (8, text(40))]
    docs = spark.createDataFrame(given, "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = decontamination.drop_contaminated(docs, items).collect()
    assert sorted(r.text for r in left) == sorted(t for _, t in given if item not in t)

    known = [(i, " ".join(RANDOM.choice(words) for _ in range(40)), lang) for i in range(200) for lang, words in
             (("a", ["the", "and", "with", "house"]), ("b", ["und", "der", "mit", "zug"]))]
    odd = [(None, "...", "a"), (0, "123", "b"), (None, "the house and the house with the house", "a"), (None, None, "a")]
    docs = spark.createDataFrame([*known, *odd], "doc_id long, text string, lang string")
    left = language.drop_undetermined(docs)
    assert left.columns == docs.columns
    assert sorted(tuple(r)[1] for r in left.collect()) == sorted([*(t for _, t, _ in known), odd[2][1]])


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 0, "message", "user", "hi"),
        (1, 1, 1, "message", "assistant", "He"),
        (1, 1, 2, "delta", None, "llo"),
        (1, 1, 3, "regenerate", None, None),
        (1, 1, 5, None, None, "day"),
        (1, 1, 4, "delta", None, "Good "),
        (1, 2, 6, "message", "user", "a"),
        (1, 2, 7, "edit", None, "b"),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    got = chat.fold_events(events).orderBy("turn").select("role", "text").collect()
    assert [tuple(r) for r in got] == [("user", "hi"), ("assistant", "Good day"), ("user", "b")]


def test_chat_records_read_back(spark):
    # made-up texts that imitate the marks of chat templates
    odd = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|> <\\\\</s>", "<", "|im_sep|>", "", None, "a\\b"]
    given = [(7, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(odd)]
    rows = spark.createDataFrame(given, "conv_id long, turn long, role string, text string")
    turns = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in given)
    learned = "".join(t or "" for _, _, r, t in given if r == "assistant")
    (got,) = chat.conversation_digests(rows).collect()
    sha = [hashlib.sha256(x.encode()).hexdigest() for x in (turns, learned)]
    assert (got.n_turns, got.turns_sha256, got.loss_chars, got.loss_sha256) == (len(odd), sha[0], len(learned), sha[1])


def test_packing_holds_every_token_once(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    pieces = packing.pack_documents(docs.where("doc_id > 0"), path, 256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    want = {i: [*encoding(path).encode_ordinary(t or ""), packing.END_OF_TEXT] for i, t in rows if i}
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in texts.items()} == want
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_token_ids_are_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    full.encode_special_tokens = True
    for t in ["", "a  b \n c", "it's <|endoftext|>", "日本 é x\u0085 1٣", text(50)]:
        assert encoding(os.path.join(folder, RANKS_FILE)).encode_ordinary(t) == full.encode(t, add_special_tokens=False).ids


def test_runs_of_a_million_blanks_are_encoded():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = encoder(os.path.join(folder, RANKS_FILE))
    for blanks in (" " * 1_000_000, "\n" * 1_000_000, " \n\u3000\t" * 250_000):
        for t in (f"a{blanks}word {blanks}", f"{blanks}. b", f"a  b{blanks}\nc"):
            assert encode(t) == full.encode(t, add_special_tokens=False).ids


def test_boilerplate_needs_many_sites(spark):
    given = [(i, f"own {i}\n shared \nfew" if i < 4 else f"own {i}\nshared\n", f"s{i}") for i in range(12)]
    given += [(20 + i, "same site", "s1") for i in range(30)] + [(90, None, None), (91, "", "s1")]
    docs = spark.createDataFrame(given, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_removed) for r in boilerplate.remove_boilerplate(docs, 5).collect()}
    assert got[0] == ("own 0\nfew", 1) and got[5] == ("own 5\n", 1)
    assert got[20] == ("same site", 0) and got[90] == (None, 0) and got[91] == ("", 0) and len(got) == len(given)


def test_copied_texts_are_no_boilerplate(spark):
    copied, near = [text(30) for _ in range(4)], [text(30) for _ in range(4)]
    given = [(i, "\n".join([*copied, "shared"]), f"s{i}") for i in range(8)]
    given += [(10 + i, "\n".join([*near, f"end {i}", "shared"]), f"s{i}") for i in range(8)]
    given += [(20 + i, f"{text(20)}\nshared", f"s{i}") for i in range(5)]
    given += [(None, "\n".join(copied), "s9"), (0, text(20), "s9")]
    docs = spark.createDataFrame(given, "doc_id long, text string, source string")
    got = [(r.doc_id, r.text) for r in boilerplate.remove_boilerplate(docs, 5).collect()]
    key = lambda row: (row[0] is None, row)
    assert sorted(got, key=key) == sorted(((i, t.removesuffix("\nshared")) for i, t, _ in given), key=key)


@pytest.mark.parametrize("few", [0, 10_000])
def test_copies_with_changed_lines_are_no_boilerplate(spark, monkeypatch, few):
    monkeypatch.setattr(boilerplate, "FEW_LINES", few)
    lines = [text(12) for _ in range(10)]
    given = []
    for i in range(60):
        changed = list(lines)
        changed[RANDOM.randrange(10)] = text(12)
        given.append((None if i % 2 else 1, "\n".join([*changed, "shared"]), f"s{i}"))
    given += [(2, f"{text(20)}\nshared", f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(given, "doc_id long, text string, source string")
    got = [r.text for r in boilerplate.remove_boilerplate(docs, 10).collect()]
    assert sorted(got) == sorted(t.removesuffix("\nshared") for _, t, _ in given)
    assert boilerplate.remove_boilerplate(docs.limit(0)).count() == 0


def test_licences(spark):
    mit = "The MIT License\n\nCopyright (c) 2020 Someone\n\n" + licences.KNOWN[0][1].lower().replace(",", " ,")
    given = [mit, "x\nreleased under the MIT Licence\ny", "The MIT idea", None, ""]
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    assert {tuple(r) for r in licences.find_licences(docs).collect()} == {(0, "MIT", None), (1, "MIT", 1)}


def test_full_licence_texts(spark):
    texts = {r.licence: r.text for r in licences.known_licences(spark).collect() if r.text.count("\n") > 15}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    bsd = texts["BSD-3-Clause"].replace("<year> <owner>", "2020, Someone").replace("the copyright holder", "Someone")
    bsd = re.sub(r"(?m)^\d\.", "*", bsd.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOMEONE"))
    given = [*texts.items(), ("BSD-3-Clause", f"BSD 3-Clause License\n\n{bsd}")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(given)], "doc_id long, text string")
    whole = licences.find_licences(docs).where("line is null").collect()
    assert {(r.doc_id, r.licence) for r in whole} == {(i, name) for i, (name, _) in enumerate(given)}
    own = spark.createDataFrame([("own", "Our own\nterms."), ("none", "")], "licence string, text string")
    docs = spark.createDataFrame([(1, "our OWN terms"), (2, ""), (3, bsd)], "doc_id long, text string")
    assert [tuple(r) for r in licences.find_licences(docs, own).collect()] == [(1, "own", 0)]


def test_models_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    right = language.document_languages(spark, folder).where("held_out").join(docs, "doc_id").selectExpr("avg(int(lang_pred = lang)) x")
    assert right.first().x > 0.97
    scored = quality.document_quality(spark, folder).where("held_out").join(labels.withColumnRenamed("quality", "label"), "doc_id")
    assert scored.selectExpr("avg(int(int(kept) = label)) x").first().x > 0.95


def test_empty_table(docs):
    none = docs.limit(0)
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert similar_texts.similar_groups(none).count() == 0
    assert exact_copies.exact_copies(none).count() == 0
