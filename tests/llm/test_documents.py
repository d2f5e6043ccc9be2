"""Text operators against plain readings of their rules, over small rows that the tests make up."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import near_duplicates as near
from rollcall.llm import repeated_passages as passages
from rollcall.llm.benchmark_leaks import benchmark_leaks
from rollcall.llm.conversations import repair_conversations
from rollcall.llm.encoding import TextEncoder
from rollcall.llm.licenses import scan_licenses
from rollcall.llm.manifest import prove_rows
from rollcall.llm.personal_data import BASE_KINDS, anchor_automaton, find_items, find_personal_data, passes_luhn
from rollcall.llm.repeated_lines import remove_shared_lines
from rollcall.llm.similar_vectors import similar_vectors
from rollcall.llm.source_mixing import mix_sources
from rollcall.llm.token_files import TokenShard, open_folder, read_token_files, write_token_files
from rollcall.llm.toxicity import score_toxicity, train_on_labels

DOCUMENTS = "doc_id long, text string, source string, component string, block string"


def documents(spark, rows):
    """Rows with extra columns named like the operators' own ones."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], DOCUMENTS)


def prose(seed: int, n: int, words: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def smallest_reachable(ids, links):
    out = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(out[a], out[b])
            changed |= out[a] != low or out[b] != low
            out[a] = out[b] = low
    return out


@pytest.mark.parametrize("task_shingles", [near.TASK_SHINGLES, 4_000])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(near, "TASK_SHINGLES", task_shingles)
    rng = random.Random(2)
    rows = [(0, None, "a"), (1, "", "a"), (2, " \t ", "a"), (3, "One two", "a"), (4, "one TWO", "a"), (5, "one", "a")]
    base = prose(3, 150)
    for k in range(10, 60):  # copies with up to eight edits lie on both sides of the threshold
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10_000)}"
        rows.append((k, " ".join(copy), "a"))
    rows += [(k, " ".join(prose(k, 40)), "b") for k in range(60, 70)] + [(99, " ".join(prose(7, 30_000)), "b")]
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    found = near.near_duplicates(documents(spark, [*rows, (None, "one", "a")])).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        *((i, len(sets[i]), want[i], want[i] == i) for i in sets), (None, 1, None, True)}


@pytest.mark.parametrize("crowded", [passages.CROWDED, 0])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    shared = [prose(k, n, 10_000) for k, n in ((1, 49), (2, 50), (3, 51), (4, 130))]
    rng = random.Random(5)
    rows = {0: "", 1: " ".join(shared[3])}
    for k in range(2, 30):
        words = [w for part in rng.sample(shared, 3) for w in [*prose(100 + k, rng.randrange(5), 10_000), *part]]
        rows[k] = "\n".join(words)
    rows[30], rows[31] = rows[7], "a " * 300
    first, split = {}, {i: t.split() for i, t in rows.items()}
    for i, words in split.items():
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    want = set()
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)}
        want.add((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = passages.remove_repeated_passages(documents(spark, [*((i, t, "a") for i, t in rows.items()), (None, None, "a")]))
    assert {tuple(r) for r in found.collect()} == {*want, (None, 0, 0, "")}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 24))
    vectors = [c + rng.standard_normal(24) * s for c in centres for s in (0, 0, 0.15, 0.2, 0.25)]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = smallest_reachable(range(len(vectors)), [tuple(map(int, p)) for p in np.argwhere(linked)])
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None, 1.0]), (905, [1.0, 2.0])]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(k, v, "x") for k, v in odd]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {
        *((k, int(linked[k].sum()), want[k], want[k] == k) for k in want), *((k, 0, k, True) for k, _ in odd)}


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(3)
    anchors = anchor_automaton()
    for _ in range(3_000):  # made-up strings of the characters that the patterns use
        text = "".join(rng.choice("aB129 .-+@()%_:é\n411") for _ in range(rng.randrange(60)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) <= 255]
        cards = ((m, re.sub("[ -]", "", m[0])) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text))
        want += [("card", *m.span()) for m, digits in cards if 16 <= len(digits) <= 19 and passes_luhn(digits)]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert [i for i in find_items(text, anchors) if i[0] in BASE_KINDS] == want
    # Made-up credentials for the test.
    text = "see https://ana:pw1@x.test IBAN: GB82 WEST 1234 5698 7654 32, token = \"abcdef123456\""
    assert [text[a:b] for kind, a, b in find_items(text, anchors) if kind not in BASE_KINDS] == [
        "https://ana:pw1@x.test", "GB82 WEST 1234 5698 7654 32", "abcdef123456"]
    assert [r.spans for r in find_personal_data(documents(spark, [(1, None, "a")])).collect()] == [""]


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = {"[UNK]": 0, "[END]": 1, "a": 2, "b": 3, ",": 4}
    for pre, name in ((pre_tokenizers.Whitespace(), "words"), (pre_tokenizers.Split(" x ", "isolated"), "whole")):
        model = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
        model.pre_tokenizer = pre
        model.save(f"{scratch}/{name}.json")
        rows = [(5, "a b, a", "s"), (None, "b", "s"), (2, None, "s"), (2, "a", "s"), (-3, "b " * 5_000, "s"), (2, "a", "s")]
        folder = f"{scratch}/{name}"
        shards = write_token_files(documents(spark, rows), folder, f"{scratch}/{name}.json")
        want, start = [], 0
        for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
            ids = np.array([*model.encode(text or "").ids, 1], "<u4")
            want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert sorted(map(tuple, read_token_files(shards, folder).collect()), key=lambda r: r[1]) == want
    held = [TokenShard(open_folder(folder), r.shard) for r in shards.collect()]
    assert [sum(s.ids(5) is not None for s in held), sum(s.ids(77) is not None for s in held)] == [1, 0]


def test_account_numbers_and_keys_in_running_text():
    # Made-up and published example numbers, all valid by their check digits.
    ibans = ["ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    for iban in ibans:
        for text in (f"IBAN: {iban} from my bank", f"iban {iban}", f"IBAN={iban.replace(' ', '')}, thanks", f"Iban: {iban} a b c"):
            (kind, start, end), = [i for i in find_items(text, anchor_automaton()) if i[0] == "account"]
            assert text[start:end].replace(" ", "") == iban.replace(" ", "")
    text = "const apiKey = 'made-up-4711-value'; ApiKey: made0up1value2"
    assert [text[a:b] for kind, a, b in find_items(text, anchor_automaton()) if kind == "secret"] == ["made-up-4711-value", "made0up1value2"]


def test_benchmark_items_with_other_numbers(spark):
    item = "A train covers 120 km in 2 hours and then another 60 km so how far does it travel altogether before it stops"
    other = item.replace("120", "300").replace("2 hours", "5 hours").replace("60", "45")
    mixed = item.replace("how far", "how 120 far"), other.replace("45", "300")
    rows = [(1, f"Before it. {item} and after.", "a"), (2, f"x {other} y", "a"), (3, " ".join(prose(1, 200)), "a"), (4, None, "a"), (5, "", "a")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, item), (7, item)], "item_id long, text string")
    found = benchmark_leaks(documents(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(1, 7, False), (2, 7, True)]
    twice = spark.createDataFrame([(7, mixed[0].replace("another 60", "another 120"))], "item_id long, text string")
    wrong = [(1, mixed[0].replace("covers 120", "covers 300").replace("another 60", "another 45"), "a")]
    assert benchmark_leaks(documents(spark, wrong), twice).collect() == []  # 120 would stand for two numbers


def test_benchmark_items_with_words_added_or_dropped(spark):
    words = prose(6, 54, 10_000)
    words[5] = words[20] = words[40] = "12"
    copies = [[*words[:12], "added", *words[12:]], words[:30] + words[31:], ["15" if w == "12" else w for w in [*words[:30], "added", *words[30:]]]]
    rows = [(k, " ".join([*prose(k, 30), *copy, *prose(9, 30)]), "a") for k, copy in enumerate(copies)]
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = benchmark_leaks(documents(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 7, False), (1, 7, False), (2, 7, True)]


def test_short_benchmark_items_inside_texts(spark):
    items = ["what is the capital of france?", "Define osmosis", "Add 3 and 4 to it", "12 13 14"]
    before, after = (" ".join(prose(k, 30)) for k in (1, 2))
    rows = [(0, f"{before}. What is the capital of France? {after}", "a"), (1, f"{before} define osmosis, {after}", "a"), (2, items[0], "a"),
            (3, f"{before} add 5 and 6 to it {after}", "a"), (4, f"{before} what is the capital {after} 12 13 14", "a")]
    found = benchmark_leaks(documents(spark, rows), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 0, False), (1, 1, False), (2, 0, False), (3, 2, True), (4, 3, False)]


def test_every_verbatim_benchmark_item_is_found(spark):
    """Random items, many of them mostly numbers, stand word for word in documents, also behind inconsistent variants of themselves."""
    rng = random.Random(8)
    items = [" ".join(rng.choice([str(rng.randrange(99)), rng.choice("+-*/="), "km", f"w{rng.randrange(300)}"]) for _ in range(rng.randrange(4, 40))) for _ in range(40)]
    items += ["Compute 17 * 23 - 5", "A car takes 12 bags and 12 boxes to the town of the two brothers who own 12 of them"]
    variant = items[-1].replace("12 bags", "13 bags").replace("12 boxes", "14 boxes")
    texts = [" ".join([*prose(k, 40), *(items[i].upper() if k % 2 else items[i] for i in rng.sample(range(42), 2)), *prose(k + 99, 40)]) for k in range(60)]
    texts += [f"{variant} {' '.join(prose(5, between))} {items[-1]}" for between in (0, 3, 60)] + [" ".join(prose(7, 20_000)) + " " + items[40]]

    def plain(text):
        return " " + " ".join(w.strip(".,") for w in text.lower().split()) + " "

    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if plain(item) in plain(text)}
    found = benchmark_leaks(documents(spark, [(k, t, "a") for k, t in enumerate(texts)]), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r.changed for r in found.collect()}
    assert len(want) > 100 and want <= set(found) and not any(found[pair] for pair in want)
    assert len(set(found) - want) < 10


def test_benchmark_items_in_other_case(spark):
    item = "A train takes Anna Berg from Oslo to Bergen with 12 bags so how many of them does Anna lose when she sleeps"
    items = [item, item.upper(), item.lower()]
    rows = [(k, f"Before it. {text} and after.", "a") for k, text in enumerate(items)]
    rows += [(3, f"x {item.replace('Anna', 'Eva').replace('Oslo', 'Rome')} y", "a"), (4, "SOME OTHER TEXT IN CAPITALS " * 9, "a")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in benchmark_leaks(documents(spark, rows), benchmark).collect()}
    assert {pair for pair in found if pair[0] != 3} == {(d, i) for d in range(3) for i in range(3)}
    assert not any(found[d, i] for d in range(3) for i in range(3)) and found[3, 0]


def test_lines_of_many_sites(spark):
    rows = [(k, f"own {k}\n  Shared notice \n\nshared by few", f"s{k % 9}" if k else None) for k in range(12)]
    rows = [(i, t if k < 3 else t.replace("shared by few", "x"), s) for k, (i, t, s) in enumerate(rows)] + [(50, None, "s1")]
    found = {r.doc_id: r for r in remove_shared_lines(documents(spark, rows)).collect()}
    assert found[2].text == "own 2\n\nshared by few" and (found[2].n_lines, found[2].n_removed) == (4, 1)
    assert found[5].text == "own 5\n" and found[50].text is None and len(found) == 13


def test_shared_lines_equal_exact_counts(spark):
    rng = random.Random(9)
    lines = ["", " ", "\t", *[f"line {k}" for k in range(40)]]
    rows = [(k, rng.choice(["\n", "\r\n"]).join(rng.choices(lines, range(43, 0, -1), k=6)), f"s{rng.randrange(12)}") for k in range(150)]
    rows += [(900, "once more " * 30_000 + "\nline 0", "s1"), rows[0], rows[0]]
    sites = {}
    for _, text, site in rows:
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    shared = {line for line, found in sites.items() if line and len(found) >= 8}
    want = [(i, sum(line.strip() in shared for line in t.split("\n")), "\n".join(line for line in t.split("\n") if line.strip() not in shared)) for i, t, _ in rows]
    assert 5 < len(shared) < 40
    assert sorted((r.doc_id, r.n_removed, r.text) for r in remove_shared_lines(documents(spark, rows)).collect()) == sorted(want)


def test_mixing_loses_nothing_and_keeps_to_its_limits(spark):
    rows = [(k, "four " * 40, "big" if k % 10 else "small" if k % 20 else None) for k in range(400)]
    mixed = mix_sources(documents(spark, rows)).groupBy("source").count().collect()
    count = {r["source"]: r["count"] for r in mixed}
    assert count["big"] == 360 and 38 <= count["small"] <= 40 and 38 <= count[None] <= 40
    half = mix_sources(documents(spark, rows), most_repeats=1.0, budget=200 * 50).count()
    assert 190 <= half <= 200
    assert mix_sources(documents(spark, []).limit(0)).collect() == []


def test_mixing_reaches_an_entropy(spark):
    sizes = {"a": 300, "b": 60, "c": 12, None: 3}
    docs = documents(spark, [(k, "four" * 5, s) for s, n in sizes.items() for k in range(n)])

    def weights(exponent):
        powers = {s: n**exponent for s, n in sizes.items()}
        return {s: p / sum(powers.values()) for s, p in powers.items()}

    for entropy in (0.9, 1.2):
        fits = [x / 4096 for x in range(4097) if -sum(w * np.log(w) for w in weights(x / 4096).values()) >= entropy]
        mixed = mix_sources(docs, entropy=entropy, most_repeats=1e9).groupBy("source", "mix_weight").count().collect()
        used = sum(r["count"] for r in mixed)
        for r in mixed:
            assert r.mix_weight == pytest.approx(weights(max(fits))[r.source], rel=0.01)
            assert r["count"] / used == pytest.approx(r.mix_weight, abs=1 / 300)
    strict = {r.source: r.mix_weight for r in mix_sources(docs, entropy=1.3, most_repeats=2.0).select("source", "mix_weight").distinct().collect()}
    assert (strict[None] / 3) / (strict["a"] / 300) == pytest.approx(2.0, rel=0.01)  # the limit on repeats holds against the entropy


def test_empty_tables_give_empty_results(spark, scratch):
    from tokenizers import Tokenizer, models

    Tokenizer(models.WordLevel({"[UNK]": 0, "[END]": 1}, unk_token="[UNK]")).save(f"{scratch}/words.json")
    none = documents(spark, []).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    for found in (
            find_personal_data(none), benchmark_leaks(none, spark.createDataFrame([(1, "What is it?")], "item_id long, text string")),
            benchmark_leaks(documents(spark, [(1, "What is it?", "a")]), spark.createDataFrame([], "item_id long, text string")),
            score_toxicity(none, train_on_labels(none, labels)), near.near_duplicates(none), remove_shared_lines(none),
            similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")),
            read_token_files(write_token_files(none, f"{scratch}/files", f"{scratch}/words.json"), f"{scratch}/files"),
            passages.remove_repeated_passages(none), prove_rows(none, ["doc_id", "text"]), repair.reports, repair.turns, scan_licenses(none)):
        assert found.collect() == []


def test_very_long_texts(spark):
    """One document of eight million characters stands beside short ones; what it holds at its end is found."""
    size = 1_200_000
    filler = " ".join(prose(1, size, 50_000))
    shared = " ".join(f"s{k}" for k in range(60))
    item = "Which river runs through the old town of the twelve bridges"
    docs = documents(spark, [(1, shared, "a"), (2, f"{filler} {shared} {item}, says ana@x.test under the MIT License.", "a"), (3, "x", "a")])
    spans = {r.doc_id: r.n_email for r in find_personal_data(docs).select("doc_id", "n_email").collect()}
    assert spans == {1: 0, 2: 1, 3: 0}
    assert [r.doc_id for r in benchmark_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()] == [2]
    kept = {r.doc_id: r.n_removed for r in passages.remove_repeated_passages(docs).select("doc_id", "n_removed").collect()}
    assert kept == {1: 0, 2: 60, 3: 0}
    licences = {r.doc_id: (r.n_words, r.first_word, r.labels) for r in scan_licenses(docs).collect()}
    assert licences[2] == (size + 60 + 11 + 8, size + 60 + 11 + 6, "mit")


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)

    def text(bad: bool) -> str:  # made-up insults for the test
        sentences = [" ".join(prose(rng.randrange(10**9), 8)) for _ in range(6)]
        return ". ".join([*sentences, f"you {rng.choice(('foowit', 'barwit'))} w1" if bad else "you w2 w1"]) + "."

    rows = [(k, text(k % 4 == 0), "a") for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    long = "w1 w2 w3. " * 100_000
    docs = documents(spark, [*rows, (900, None, "a"), (901, "", "a"), (902, long, "a"), (903, f"{long} you foowit w1.", "a"),
                             (904, " ".join(t for k, t, _ in rows if k % 4) * 5, "a")])
    scored = {r.doc_id: r for r in score_toxicity(docs, train_on_labels(docs, labels)).collect()}
    right = sum((scored[k].toxicity >= 0.7) == (k % 4 == 0) for k in range(300, 600))
    assert scored[904].toxicity < 0.1  # 450 clean documents in one, five times over
    assert right >= 294 and scored[900].toxicity < 0.1 and scored[901].toxicity < 0.1
    assert "wit" in scored[304].toxic_sentence
    assert scored[902].toxicity < 0.1 and scored[903].toxicity >= 0.7 and "foowit" in scored[903].toxic_sentence


def test_toxicity_with_odd_labels(spark):
    docs = documents(spark, [(1, "w1 w2.", "a"), (2, None, "a"), (2, None, "a"), (None, "w3", "a")])
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, None), (None, 1), (77, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("toxic = 0"), labels.limit(0)):
        scored = score_toxicity(docs, train_on_labels(docs, known)).collect()
        assert len(scored) == 4 and all(0 <= r.toxicity <= 1 for r in scored)


def test_ids_of_remembered_words_are_those_of_whole_texts():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    rng = random.Random(8)
    pieces = ["a", "To", "be", ".", "...", "3.14", "\u2026", "\u00a0", "\u0301", "\u00c9", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "!!", "\x01", "\U0001f600", "\u03a3"]
    texts = ["".join(rng.choice([*pieces, " ", "\n"]) for _ in range(rng.randrange(40))) for _ in range(3_000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            encoder = TextEncoder(file.read())
        want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        ids, sizes = encoder.encode(pa.array([*texts, None]))
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes))] == [*want, [], []]
