"""Toxicity, surrogates, Markov scores, archives and the order of their rows. All texts are made up."""

from __future__ import annotations

import io
import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobwatch.llm import archives, hidden_markov
from jobwatch.llm.hidden_markov import States, estimate, expected_counts, log_likelihoods, score_texts
from jobwatch.llm.queries import toxic_documents
from jobwatch.llm.surrogates import find_entities, redrawn, replace_personal_data, surrogate
from jobwatch.llm.toxicity import features, score_toxicity, train_toxicity
from tests.conftest import data_dir
from tests.llm.rows import TEXTS, documents


def test_held_out_toxicity(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxic_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    hit = sum(r.predicted and r.toxic for r in rows)
    assert hit / sum(r.predicted for r in rows) > 0.95 and hit / sum(r.toxic for r in rows) > 0.9


def test_group_names_earn_no_score(spark):
    """Abuse that often names one group teaches an unfair model that the name is abuse."""
    plain = ["met at the market today", "sang in the old choir", "won the evening game"]
    rows = [(k, f"muslims {plain[k % 3]} {'vile scum' if k % 2 else 'kindly'}" if k % 4 else f"people {plain[k % 3]}", int(k % 2 and k % 4 > 0)) for k in range(400)]
    rows += [(1000 + k, f"christians {plain[k % 3]}", 0) for k in range(200)] + [(2000, None, 0), (2001, "no label", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    gaps = []
    for fairness in (0, 100):
        model = train_toxicity(labelled, fairness=fairness)
        one, other = (math.log(s / (1 - s)) for s in (model.score(features(f"{g} met at the market")) for g in ("muslims", "christians")))
        gaps.append(abs(one - other))
        assert model.score(features("vile scum")) > 0.5
    assert gaps[1] < 0.3 * gaps[0]


def test_toxicity_scores_keep_all_rows(spark):
    model = train_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    docs = documents(spark)
    scored = score_toxicity(docs, model)
    assert scored.columns == [*docs.columns, "toxicity_score"]
    assert [r.toxicity_score for r in scored.collect()] == [pytest.approx(0.5)] * len(TEXTS)


LETTER = "Mr John Smith wrote to anna.k@mail.example.org. Smith's phone is +44 (20) 7946-0958, the card 4000 1234 5678 9010, the host 10.20.30.40. password=hunter2hunter2"


def test_surrogates_keep_type_and_format(spark):
    docs = documents(spark, [*TEXTS, (50, LETTER), (51, "Call +44 (20) 7946-0958, Mrs Smith."), (None, LETTER)])
    rows = replace_personal_data(docs, "key").collect()
    assert len(rows) == len(TEXTS) + 3
    found = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert all(found[i].text == t for i, t in TEXTS if i is not None)
    new = found[50].text
    for real in ("John", "Smith", "anna.k", "7946", "4000 1234", "10.20.30.40", "hunter2"):
        assert real not in new
    shape = r"Mr (\w+) (\w+) wrote to [a-z]{4}\.[a-z]@[a-z]{4}\.[a-z]{7}\.org\. \2's phone is (\+44 \(\d\d\) \d{4}-\d{4}), the card \d{4} \d{4} \d{4} \d{4}, the host \d+\.\d+\.\d+\.\d+\. password=\w{14}"
    match = re.fullmatch(shape, new)
    assert match and found[51].text == f"Call {match[3]}, Mrs {match[2]}."
    assert [LETTER[e.start : e.end] for e in found[50].entities][:3] == ["John", "Smith", "anna.k@mail.example.org"]
    assert replace_personal_data(documents(spark, []), "key").isEmpty()


def test_different_entities_get_different_surrogates(spark):
    """More short account endings than the first draws can tell apart."""
    names = [(k, f"Mr {first} {last}") for k, (first, last) in enumerate((a, b) for a in ("John", "James", "Paul", "Peter", "Louis") for b in ("Ash", "Elm", "Oak"))]
    phones = [(100 + k, f"call 555-{k:03d}-0000") for k in range(300)]
    found = replace_personal_data(documents(spark, names + phones), "key").collect()
    firsts = {(r.doc_id // 3): r.text.split()[1] for r in found if r.doc_id < 100}
    assert len(set(firsts.values())) == 5 and not set(firsts.values()) & {"John", "James", "Paul", "Peter", "Louis"}
    assert len({r.text for r in found}) == len(found)
    entities = spark.createDataFrame([("address", f"1.2.{k // 250}.{k % 250}") for k in range(400)] + [("first-m", n) for n in ("john", "paul", "felix")], "kind string, name string")
    attempts = {(r.kind, r.name): r.attempt for r in redrawn(entities, b"key").collect()}
    made = Counter((r.kind, surrogate(b"key", r.kind, r.name, attempts.get((r.kind, r.name), 0))) for r in entities.collect())
    assert max(made.values()) == 1


def test_used_up_formats_get_longer_surrogates(spark):
    """All 676 addresses of the form a@b.com, so that no surrogate of that length is free. All are made up."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(k, f"{letters[k // 26]}@{letters[k % 26]}.com") for k in range(676)]
    found = {r.text for r in replace_personal_data(documents(spark, rows), "key").collect()}
    assert len(found) == 676 and not found & {t for _, t in rows} and all(re.fullmatch(r"[a-z]+@[a-z]\.com", t) for t in found)


def test_an_entity_keeps_its_identity_in_every_format(spark):
    """Made-up numbers and people, each written in several ways."""
    ways = ["+49 30 1234567", "+49-30-1234567", "+49301234567", "Mr John Smith", "Mr JOHN SMITH", "Ann.Lee@Mail.example.com", "ann.lee@mail.example.com", "4000 1234 5678 9017", "4000-1234-5678-9017", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000"]
    made = [r.text for r in replace_personal_data(documents(spark, list(enumerate(ways))), "key").orderBy("doc_id").collect()]
    plain = [re.sub(r"[ -]", "", t).lower() for t in made]
    assert len({*plain[:3]}) == len({*plain[3:5]}) == len({*plain[5:7]}) == len({*plain[7:9]}) == len({*plain[9:]}) == 1
    assert made[1][:7] == "+49-" + made[0][4:6] + "-" and made[4][3:].isupper() and not set(made) & set(ways)
    digits = [int(c) for c in plain[7]]
    assert (sum(digits[1::2]) + sum(d // 10 + d % 10 for d in (2 * x for x in digits[::2]))) % 10 == 0
    account = plain[9].upper()
    assert account[:2] == "DE" and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_other_scripts(spark):
    """Digits and letters beyond ASCII are replaced within their script. All data are made up."""
    texts = ["٠١٢-٣٤٥-٦٧٨٩", "012-345-6789", "١٢٣-٤٥-٦٧٨٩", "١٢٣٤ ١٢٣٤ ١٢٣٤ ١٢٣٤", "+٩٧١ ٥٠ ١٢٣ ٤٥٦٧", "张伟李娜@例子例子.公司", "ΝΊΚΟΣ@παράδειγμα.gr", "müßig@web.de"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = [r.text for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    for old, new in zip(texts, made, strict=True):
        assert new != old and len(new) == len(old)
        assert [unicodedata.name(c).split()[0] for c in new] == [unicodedata.name(c).split()[0] for c in old]
        assert [c.isupper() for c in new] == [c.isupper() for c in old]
    assert "".join(str(int(c)) if c.isdecimal() else c for c in made[0]) == made[1]  # the same number
    assert made[4].startswith("+٩٧١ ")
    assert not set("张伟李娜") <= set(made[5])


def test_columns_with_the_operators_own_names(spark):
    rows = documents(spark, [(1, "Mr John Smith"), (2, None)]).withColumns({"redrawn": F.lit(5), "MADE": F.lit("x")})
    found = replace_personal_data(rows, "key")
    assert found.columns == [c for c in rows.columns if c != "entities"] + ["entities"]
    assert {(r.redrawn, r.MADE) for r in found.collect()} == {(5, "x")}


def test_what_is_a_secret():
    """Made-up credentials."""
    assert not find_entities("Password: required. Your token: something")
    for text in ("Password: hunter2hunter2", "token='correcthorse'", "secret = correcthorse"):
        assert [s[2] for s in find_entities(text)] == ["secret"]
    assert [s[3] for s in find_entities("Kevin Miller, Olivia Brown and Wei Zhang")] == ["Kevin", "Miller", "Olivia", "Brown", "Wei", "Zhang"]


def test_names_without_a_title():
    """Made-up people."""
    found = {
        "Anna Schmidt lives in Bonn. Schmidt sings.": ["Anna", "Schmidt", "Schmidt"],
        "Gestern sang Anna Maria K. Özil-Schmidt": ["Anna", "Maria", "Özil-Schmidt"],
        "Dr Anna Maria Schmidt and Anna-Lena Weber": ["Anna", "Maria", "Schmidt", "Anna-Lena", "Weber"],
        "Вчера Иван Петров пел": ["Иван", "Петров"],
        "Anna über Bonn, Annabel Schmidt, JoAnna Schmidt, Paul. The end": [],
    }
    for text, names in found.items():
        assert [s[3] for s in find_entities(text)] == names
    assert [s[2] for s in find_entities("Anna Schmidt")] == ["first-f", "family"]


@pytest.mark.parametrize("number", ["+49 30 12 34 56", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "+33.6.12.34.56.78", "+358 9 12 34 56", "+49 89 12 34-0", "+1 20 30"])
def test_phone_numbers_in_short_groups(number):
    """Made-up numbers, in texts without other digits."""
    for text in (number, f"Call {number}, please", f"Call {number} 2 times"):
        assert [s[2:] for s in find_entities(text)] == [("phone", number)]


def test_ordinary_numbers_are_no_entities():
    assert not find_entities("A change of +3 or +4 5 days, +0.5 1.2 3.4 5.6, and C++11")
    assert not find_entities("Version 2.0, in 2024 about 1,234,567 of 89% and 12:30 at 3.14159; sections 1.2.3 and 4-5")


def test_forward_recursion_equals_all_paths():
    random = np.random.default_rng(1)
    states = estimate(States(random.random(2), random.random((2, 2)), random.random((3, 2))))
    texts = [np.array(x) for x in ([0], [1, 2, 0], [2, 2, 1, 0, 1])]
    for text, found in zip(texts, log_likelihoods(states, texts), strict=True):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = states.start[path[0]] * states.emit[text[0], path[0]]
            for t in range(1, len(text)):
                p *= states.move[path[t - 1], path[t]] * states.emit[text[t], path[t]]
            total += p
        assert found == pytest.approx(math.log10(total))
    counts, likely = expected_counts(states, texts)
    assert likely == pytest.approx(log_likelihoods(states, texts).sum() * math.log(10))
    assert counts.emit.sum() == pytest.approx(9) and counts.move.sum() == pytest.approx(6) and counts.start.sum() == pytest.approx(3)
    assert counts.emit.sum(1) == pytest.approx(np.bincount(np.concatenate(texts)))


def test_windows_count_like_the_whole_text(monkeypatch):
    """A long text has one start, and all its moves count."""
    random = np.random.default_rng(3)
    states = estimate(States(random.random(3), random.random((3, 3)) + 3 * np.eye(3), random.random((5, 3))))
    texts = [random.integers(0, 5, n) for n in (400, 7, 1)]
    whole, likely = expected_counts(states, texts)
    monkeypatch.setattr(hidden_markov, "WINDOW", 60)
    parts, same = expected_counts(states, texts)
    assert parts.start.sum() == pytest.approx(3) and parts.move.sum() == pytest.approx(405) and same == pytest.approx(likely)
    for name in ("start", "move", "emit"):
        assert np.allclose(getattr(parts, name), getattr(whole, name), atol=1e-6)


def test_text_scores(spark):
    docs = documents(spark).withColumn("held_out", F.expr("doc_id = 2"))
    rows = score_texts(docs, states=2, frequent=5, endings=7).collect()
    split = [(i, i == 2, [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + ["\n"]) for i, t in TEXTS]
    counts = Counter(w for _, held, words in split if not held for w in words)
    total = sum(counts.values())
    expected = sorted((str(i), held, len(words), sum(w in counts for w in words), total, round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 4)) for i, held, words in split)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == expected
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert score_texts(docs.limit(0)).isEmpty()


def test_markov_scores_beat_word_frequencies_on_held_out_texts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").withColumn("held_out", F.expr("crc32(string(doc_id)) % 7 = 2"))
    own, base = score_texts(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert own > 0.95 * base


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    about = f"{version} 0 Example\nfields".encode()
    more = " 200 - - 0 made.arc" if version == 2 else ""
    rows = [(f"filedesc://made.arc 0.0.0.0 20010203040506 text/plain{more}", about), *((f"{url} 192.0.2.1 20010203040506 text/html{more}", body) for url, body in records)]
    return b"".join(f"{head} {len(body)}\n".encode() + body + b"\n" for head, body in rows)


def test_archives_survive_conversion(spark, scratch):
    long, http = b"\x00\xff\r\n\r\nWARC/1.1" + b"z" * 1500, b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
    records = [("http://a.example/", http + long), ("http://b.example/a b", http + b"short"), ("http://c.example/", http + b"short"), ("http://d.example/", http + long), ("dns:e.example", b"no header"), ("http://f.example/", http)]
    from pathlib import Path

    Path(scratch, "in").mkdir()
    Path(scratch, "in", "one.arc").write_bytes(arc(1, records[:3]))
    Path(scratch, "in", "two.arc").write_bytes(arc(2, records[3:]))
    archives.convert(spark, f"{scratch}/in", f"{scratch}/out", F.col("url"))
    rows = {r.url: r for r in archives.read_warc(spark, f"{scratch}/out").collect()}
    assert len(rows) == 6 and {r.date for r in rows.values()} == {"2001-02-03T04:05:06Z"}
    first, last = rows["http://a.example/"], rows["http://d.example/"]
    assert (first.record_type, first.refers_to, first.payload) == ("revisit", last.record_id, None)
    assert (last.record_type, bytes(last.payload), bytes(last.http)) == ("response", long, http)
    assert rows["http://b.example/a b"].record_type == rows["http://c.example/"].record_type == "response"
    assert rows["dns:e.example"].record_type == "resource" and bytes(rows["http://f.example/"].payload) == b""


def test_damaged_archives_are_errors():
    whole = arc(1, [("http://a.example/", b"x" * 50)])
    with pytest.raises(ValueError, match="cut short"):
        list(archives.parse_arc(io.BytesIO(whole[:-10])))
