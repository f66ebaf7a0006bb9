"""Surrogates; all people, numbers and addresses are made up for the test."""

import re
import time

import pytest

from shelfcast.llm.surrogates import FIRST_NAMES, Surrogates, _check_digit, replace_personal_data


def test_permutation_has_no_collisions():
    made = Surrogates(b"key")
    for domain, sizes in (("a", [10, 10, 10]), ("b", [26, 10, 5]), ("c", [8])):
        numbers = [[]]
        for size in sizes:
            numbers = [n + [d] for n in numbers for d in range(size)]
        moved = [made.permute(domain, n, sizes) for n in numbers]
        assert sorted(moved) == numbers
        assert all(new != old for new, old in zip(moved, numbers))


def test_people_never_share_a_surrogate():
    text = "Mr A. met Mr E. and Mr I. and Mr O. today"
    for key in range(200):
        initials = re.findall(r"Mr (\w)\.", Surrogates(b"%d" % key).rewrite(text)[0])
        assert len(set(initials)) == 4 and all(new != old for new, old in zip(initials, "AEIO"))


def test_an_entity_has_one_surrogate_in_all_documents():
    made = Surrogates(b"key")
    address, number, name = "ann@mail.test", "+1 555 123 4567", "Mr Jonas Weber"
    for entity in (address, number, name):
        new = made.rewrite(entity)[0]
        # The second document holds the surrogate of the first as an entity of its own.
        first, second = made.rewrite(f"{new} / {entity}")[0].split(" / ")
        assert second == new != first


def test_many_names_take_linear_time():
    def names(n):
        words = (f"{a}{b}{c}{d}" for a in "BCDFGHKLMN" for b in "aeiou" for c in "bcdfghklmnprst" for d in "aeiou")
        return [word + "x" for word, _ in zip(words, range(n))]

    made = Surrogates(b"key")
    took = []
    for n in (500, 3500):
        text = " ".join(f"Mr {name} came. Then {name} left." for name in names(n))
        start = time.process_time()
        new, kinds = made.rewrite(text)
        took.append(time.process_time() - start)
        assert len(kinds) == 2 * n
        pairs = re.findall(r"Mr (\w+) came\. Then (\w+) left", new)
        assert len({a for a, _ in pairs}) == n and all(a == b for a, b in pairs)
    assert took[1] < 30 * took[0]


def test_surrogates_keep_form_and_identity():
    made = Surrogates(b"key")
    text = (
        "Frau Anna Müller wrote from anna.m7@post.example.org and 10.1.2.3, card 4111111111111111, "
        "phone +1 (212) 555-0100. Frau Anna Müller also has 4111-1111-1111-1111. господин Иван Петров"
    )
    new, kinds = made.rewrite(text)
    assert kinds == ["name", "email", "ip", "card", "phone", "name", "card", "name"]
    for secret in ("Müller", "anna", "10.1.2.3", "4111111111111111", "555-0100", "Петров"):
        assert secret not in new
    names = re.findall(r"Frau (\w+ \w+)", new)
    assert names[0] == names[1] and names[0].split()[0] in FIRST_NAMES["f", "latin"]
    assert re.search(r"господин (\w+)", new)[1] in FIRST_NAMES["m", "cyrillic"]
    cards = re.findall(r"\d{16}|\d{4}-\d{4}-\d{4}-\d{4}", new)
    assert cards[0] == cards[1].replace("-", "")
    assert _check_digit(cards[0][:-1]) == int(cards[0][-1])
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", new)
    assert Surrogates(b"other").rewrite(text)[0] != new == made.rewrite(text)[0]


def test_every_mention_of_a_name_is_replaced():
    made = Surrogates(b"key")
    cases = {
        "Brown left. Mr Daniel Brown came. Brown's car; BROWN, Daniel": ("Brown", "BROWN", "Daniel"),
        "Mrs Anna-Maria Schmidt and Mr J. R. Smith. Schmidt met J. R. Smith": (
            "Anna", "Maria", "Schmidt", "J.", "R.", "Smith",
        ),
        "Mr Sean O'Brien's dog. O'Brien and Herr Jan van der Berg, Berg": ("Sean", "Brien", "Jan", "Berg"),
        "Mr 山田太郎, 山田太郎. Mr משה כהן, כהן": ("山田", "太郎", "משה", "כהן"),
    }
    for text, secrets in cases.items():
        new = made.rewrite(text)[0]
        assert not [s for s in secrets if s in new], new
    new, kinds = made.rewrite("Mr Daniel Brown and Mrs Clara Brown met. Brown said: Daniel is here.")
    first, last = re.match(r"Mr (\w+) (\w+) and Mrs \w+ (?=\w)", new).groups()
    assert new.endswith(f" {last} met. {last} said: {first} is here.")
    assert kinds == ["name"] * 4
    assert made.rewrite("Mr B. He left. He is gone.")[0].endswith(" He left. He is gone.")


@pytest.mark.parametrize(
    "kind, number",
    [("phone", n) for n in (
        "555-123-4567", "555.123.4567", "1-555-123-4567", "(555) 123-4567", "0171 2345678", "030/1234567",
        "(030) 1234567", "020 7946 0958", "01 23 45 67 89", "0171 / 234 56 78", "02 9374 4000", "+15551234567",
    )] + [("card", n) for n in ("3782 822463 10005", "3782-822463-10005", "378282246310005")],
)
def test_number_forms(spark, kind, number):
    df = spark.createDataFrame([(f"Number: {number}.",)], "text string")
    row = replace_personal_data(df, "key").first()
    assert row["entities"] == [kind] and number not in row["text"]
    assert re.sub(r"\d", "0", row["text"]) == re.sub(r"\d", "0", f"Number: {number}.")


def test_dates_and_amounts_are_no_phone_numbers():
    text = "01-02-2024, 05.06.2023, 01/02/2024, 2024-01-01 0900, 978-3-16-148410-0, 1 000 000, 0.123456, 10:30"
    assert Surrogates(b"key").rewrite(text) == (text, [])


def test_texts_without_personal_data_stay(spark):
    texts = [None, "", "Mr and Mrs have no name here", "v1.2.3.4.5 and 2024-01-01, 12345", "é" * 9000]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, entities string")
    rows = replace_personal_data(df, "key").collect()
    assert {r["text"] for r in rows} == set(texts)
    assert all(r["entities"] == [] for r in rows)
    assert replace_personal_data(df.limit(0), "key").count() == 0
