"""Personal data: every fixed form against plain Python, what contexts teach, and the time long texts take."""

from __future__ import annotations

import random
import re
import time

from thermograph.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _is_valid(kind, found):
    digits = [int(d) for d in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_fixed_forms_equal_plain_python(spark):
    # Made-up texts of the characters that the forms are made of, with a few whole numbers and addresses.
    rng = random.Random(3)
    parts = [*"0123456789", *" .-+@()%_a", "é", "\n", "\U0001f600", "4111111111111111", "10.0.0.255", "a.b@c.de", "+43 1 2345678"]
    texts = ["".join(rng.choices(parts, k=rng.choice([5, 40, 900]))) for _ in range(300)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        assert [(s.kind, s.start, s.end) for s in row["base"]] == [
            (kind, m.start(), m.end()) for kind, form in FORMS.items() for m in re.finditer(form, texts[row["doc_id"]])
            if _is_valid(kind, m[0])]


def test_contexts_teach_most_planted_identifiers_and_few_others(spark):
    # Made-up people and numbers: most contacts have a known form, a fifth are extensions that only their place gives away.
    rng = random.Random(11)
    places = ["you can reach me at {} today", "please write to {} for details", "my private contact is {} as always"]
    others = ["the order {} was shipped", "see item {} of the list", "version {} is out"]
    texts, planted, decoys = [], set(), set()
    for k in range(600):
        if k % 2:
            decoys.add(decoy := f"{rng.randrange(10**5, 10**8)}")
            texts.append(rng.choice(others).format(decoy))
        elif k % 10:
            texts.append(rng.choice(places).format(f"person{k}@mail.example"))
        else:
            planted.add(extension := f"x{rng.randrange(10**5, 10**6)}")
            texts.append(rng.choice(places).format(extension))
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    learnt = {span.found for row in found.collect() for span in row["learnt"]}
    assert len(learnt & planted) >= 0.9 * len(planted)
    assert not learnt & decoys


def test_time_grows_with_the_text_and_not_its_square(spark):
    # Made-up numbers. The small text is also what warms the session up.
    def seconds(numbers):
        text = " ".join(f"call +43 555 {100000 + k} or" for k in range(numbers))
        start = time.monotonic()
        row, = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
        assert len(row["base"]) == numbers
        return time.monotonic() - start

    seconds(100)
    assert seconds(40_000) < 60
