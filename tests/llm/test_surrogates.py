"""All persons, addresses and numbers in this file are made up for the tests."""

import re

from cadenza.llm import surrogates as su

TEXTS = [
    "Write to jo.Smith7@mail1.example.com or JO.SMITH7@MAIL1.EXAMPLE.COM today.",
    "Call +1 (555) 123-4567, or +15551234567, from 10.20.30.40.",
    "Mr. John Smith met Mrs Anna Keller. Later Mr Smith left. Card 4111 1111 1111 1111 and 4111-1111-1111-1111.",
    "Иван Петров пишет. SSN 078-05-1120, not 12 or 3.14 or 2024.",
    "own \ue000 and \ue001b marks, a@b.co",
    None,
    "",
    "nothing here",
]


def test_surrogates_keep_type_format_and_identity(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 99), (None, TEXTS[1], 98)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    out = {r["kind"]: r["text"] for r in su.replace_personal_data(docs, "k").collect()}
    assert len(out) == len(rows) and out[99] == out[0] and out[98] == out[1]
    assert (out[5], out[6], out[7]) == (None, "", "nothing here")
    a, b = re.fullmatch(r"Write to (\w\w\.\w{5}\d@\w{4}\d\.\w{7}\.com) or (\S+) today\.", out[0]).groups()
    assert a.upper() == b and a != "jo.smith7@mail1.example.com"
    a, b, ip = re.fullmatch(r"Call (\+1 \(\d{3}\) \d{3}-\d{4}), or (\+1\d{10}), from ([\d.]+)\.", out[1]).groups()
    assert re.sub(r"\D", "", a) == b[1:] != "15551234567" and ip != "10.20.30.40"
    given, family, woman, again, card, same = re.fullmatch(r"Mr\. (\w+us) (\w+berg) met Mrs (\w+ina \w+berg)\. Later Mr (\w+) left\. Card (\d{4} \d{4} \d{4} \d{4}) and (\S+)\.", out[2]).groups()
    assert again == family and card.replace(" ", "-") == same != "4111-1111-1111-1111"
    digits = [int(d) for d in card[::-1] if d != " "]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"[А-Я][а-я]+ий [А-Я][а-я]+енко пишет\. SSN \d{3}-\d\d-\d{4}, not 12 or 3\.14 or 2024\.", out[3])
    assert re.fullmatch("own \ue000 and \ue001b marks, [a-z]@[a-z].co", out[4]) and "a@b.co" not in out[4]
    assert su.replace_personal_data(docs.limit(0), "k").count() == 0


def test_whole_names_and_later_mentions(spark):
    texts = [
        "Mr John Michael Smith met Mrs Anna Keller. Keller's car: KELLER, Anna, keller, Kellerman.",
        "Keller is not named here.",
        "Sir Rory O'Neil-Jones left; O'Neil-Jones and Rory.",
    ]
    out = {r["id"]: r for r in su.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").collect()}
    words = re.fullmatch(r"Mr \w+us \w+us (\w+berg) met Mrs (\w+ina) (\w+berg)\. (\w+)'s car: (\w+), (\w+), keller, Kellerman\.", out[0]["text"]).groups()
    smith, anna, keller, *later = words
    assert later == [keller, keller.upper(), anna] and smith != keller and out[0]["n_replaced"] == 5
    assert out[1]["text"] == texts[1]
    first, last, again, alone = re.fullmatch(r"Sir (\w+us) (\w+berg) left; (\w+) and (\w+)\.", out[2]["text"]).groups()
    assert (again, alone) == (last, first)


def test_private_characters_before_the_only_entity(spark):
    fronts = ["\ue000", "\ue001", "\ue001\ue002", "\ue001\ue003\ue000"]
    rows = [(i, front + entity) for i, (front, entity) in enumerate((f, e) for f in fronts for e in ("555-123-4567", "Mr Smith", "jo@b.example.com"))]
    out = {r["id"]: r for r in su.replace_personal_data(spark.createDataFrame(rows, "id int, text string"), "k").collect()}
    assert len(out) == len(rows)
    for i, text in rows:
        front = fronts[i // 3]
        assert out[i]["n_replaced"] == 1 and out[i]["text"] != text
        assert re.fullmatch(front + [r"\d{3}-\d{3}-\d{4}", r"Mr \w+berg", r"[a-z]{2}@[a-z]\.[a-z]{7}\.com"][i % 3], out[i]["text"])


def test_clashes_are_drawn_again(spark, tmp_path):
    """26 one-letter addresses: most first draws clash with another one's or with an address that exists."""
    values = [("email", f"{c}@1.co") for c in "abcdefghijklmnopqrstuvwxyz"]
    out = su.distinct_surrogates(spark.createDataFrame(values, "kind string, value string"), "k", str(tmp_path)).collect()
    assert len({r["surrogate"] for r in out}) == len(out) == 26
    assert not {r["surrogate"] for r in out} & {v for _, v in values}


def test_titles_without_gender_and_numbers_that_are_no_personal_data(spark):
    texts = [
        "Dr. Laura Bennett called Kevin Brooks and Prof. Wei Zhang.",
        "ISBN 978-3-16-148410-0 or 9783161484100, at 1700000000000 or 1700000000000000, version 10.2.3.4, v10.2.3.4, Version: 1.2.3.4.",
        "Host 10.2.3.4 and card 4111111111111111.",
    ]
    out = {r["id"]: r["text"] for r in su.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").collect()}
    assert re.fullmatch(r"Dr\. \w+ina \w+berg called \w+us \w+berg and Prof\. \w+us \w+berg\.", out[0]), out[0]
    assert out[1] == texts[1]
    assert re.fullmatch(r"Host [\d.]+ and card 4\d{15}\.", out[2]) and "10.2.3.4" not in out[2] and "4111111111111111" not in out[2]
