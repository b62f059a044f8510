"""Links, repeated text, benchmark items and fingerprints against all-pairs checks."""

import hashlib

from onramp.llm import decontamination, repeated_text, spot_fingerprints


def shingle_set(text):
    words = (text or "").translate(str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})).split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_repeats_are_cut_to_the_byte(documents, texts):
    rows = {r["doc_id"]: r for r in repeated_text.remove_repeats(documents).collect()}
    seen, cut = set(), 0
    for i, text in texts:  # in ascending order of id, the missing id last
        raw = (text or "").encode()
        windows = [raw[j:j + 50] for j in range(len(raw) - 49)]
        gone = {b for j, w in enumerate(windows) if w in seen for b in range(j, j + 50)}
        left = bytes(c for j, c in enumerate(raw) if j not in gone)
        spans = sum(j - 1 not in gone for j in gone)
        row = rows[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(raw), len(gone), spans)
        assert row["kept_sha256"] == hashlib.sha256(left).hexdigest()
        assert row["text"] == (None if text is None else left.decode(errors="ignore"))
        seen.update(windows)
        cut += len(gone)
    assert cut > 1000


def test_surroundings_of_a_frequent_anchor_are_parted(spark, monkeypatch):
    passage = "the same passage of text stands in every one of these documents, and then "
    table = spark.createDataFrame([(i, f"{i * 7919} {passage}{i * 104729} goes on in its own way {i}") for i in range(60)],
                                  "doc_id long, text string")
    want = {tuple(r) for r in repeated_text.remove_repeats(table).collect()}
    gather, most = repeated_text.earlier_holders, []

    def watched(surroundings, length):
        most.append(max([r["count"] for r in surroundings.groupBy("anchor").count().collect()], default=0))
        return gather(surroundings, length)

    monkeypatch.setattr(repeated_text, "earlier_holders", watched)
    parted = {tuple(r) for r in repeated_text.remove_repeats(table, frequent=10).collect()}
    assert parted == want and most[0] <= 10
    assert sum(r[3] >= len(passage) for r in parted) == 59


def test_windows_of_a_frequent_anchor_are_not_dealt_one_by_one(spark, monkeypatch):
    passage = "the same passage of text stands in every one of these documents, and then "
    table = spark.createDataFrame([(i, f"{i:08b} {passage}{i:08b} it goes on") for i in range(60)], "doc_id long, text string")
    want = {tuple(r) for r in repeated_text.remove_repeats(table).collect()}
    deal, dealt = repeated_text.earlier_holders_by_window, []

    def watched(surroundings, length):
        dealt.append(surroundings.count())
        return deal(surroundings, length)

    monkeypatch.setattr(repeated_text, "earlier_holders_by_window", watched)
    assert {tuple(r) for r in repeated_text.remove_repeats(table, frequent=10).collect()} == want
    assert dealt == [0]


def test_only_shared_windows_of_a_frequent_anchor_have_a_holder(spark):
    shared = b"these bytes stand in two documents, others do not."
    rows = [(1, 10, 3, 3, 0, b"ab" + shared), (1, 11, 5, 7, 0, shared + b"xyz"), (1, 12, 4, 4, 0, b"q" * 51)]
    table = spark.createDataFrame(rows, "anchor long, around long, least long, most long, lead long, bytes binary")
    found = {r["around"]: r["holders"] for r in repeated_text.earlier_holders_by_window(table, len(shared)).collect()}
    # The second surroundings stand in documents 5 to 7, so their own windows count as well.
    assert found == {11: [3, 5, 5, 5]}


def test_items_inside_documents(spark, documents, texts):
    items = [(0, texts[10][1]), (1, " ".join(texts[46][1].split()[5:30])), (2, "nothing like it " * 5), (3, None),
             (4, "one two"), (5, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = {(i, k, len(a & b) / len(a)) for k, item in items for i, t in texts
            for a, b in [(shingle_set(item), shingle_set(t))] if a and len(a & b) >= 0.8 * len(a)}
    found = decontamination.find_items(documents, table).collect()
    assert {tuple(r) for r in found} == want and len(want) > 3
    clean = {r["doc_id"] for r in decontamination.remove_contaminated(documents, table).collect()}
    assert clean == {i for i, _ in texts} - {i for i, _, _ in want}


def spot_set(fingerprint):
    length, digits = fingerprint.split(":")
    found = {digits[i:i + 8] for i in range(0, len(digits), 8)}
    assert len(found) == int(length)
    return found


def test_search_finds_all_similar_documents(documents, texts):
    rows = spot_fingerprints.edit_survival(documents).select("doc_id", "fingerprint").collect()
    known = {r["doc_id"]: spot_set(r["fingerprint"]) for r in rows if r["doc_id"] is not None}
    for least in (0.44, 0.8):
        first = {}
        for i in sorted(known):
            first.setdefault(frozenset(known[i]), i)
        want = {(first[frozenset(s)], i): 1.0 for i, s in known.items() if s and first[frozenset(s)] != i}
        alone = sorted(i for s, i in first.items() if s)
        want |= {(i, j): len(known[i] & known[j]) / len(known[i] | known[j]) for i in alone for j in alone
                 if i < j and len(known[i] & known[j]) >= least * len(known[i] | known[j])}
        found = spot_fingerprints.similar_documents(documents, least).collect()
        assert {(r["a"], r["b"]): r["likeness"] for r in found} == want and len(found) == len(want) > 5


def test_fingerprints_and_the_edited_text(documents, texts):
    rows = {r["doc_id"]: r for r in spot_fingerprints.edit_survival(documents).collect()}
    order = [(i, t or "") for i, t in reversed(texts) if i is not None]
    by_text = {}
    for at, (i, text) in enumerate(order):
        following, n = order[(at + 1) % len(order)][1], len(text) // 3
        edited = text[:len(text) - n] + following[:n]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(text, rows[i]["fingerprint"]) == rows[i]["fingerprint"]
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
        own, changed = (spot_set(rows[i][c]) for c in ("fingerprint", "edited_fingerprint"))
        assert rows[i]["near_edited"] == (len(own & changed) / len(own | changed) if own | changed else 1)
    assert max(len(spot_set(r["fingerprint"])) for r in rows.values()) > 1000
    long = [rows[i] for i, t in texts[:40]]
    assert sum(r["near_edited"] > r["near_next"] + 0.2 for r in long) > 35
    assert rows[None]["near_next"] is None
