"""Personal data against the patterns applied plainly. All numbers and addresses are made up for the test."""

from __future__ import annotations

import random
import re

from contrail.llm import pii


def plain(text):
    """Base spans by the plain patterns."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(x) <= 255 for x in m[0].split("."))]
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 12, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            odd = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if low <= len(digits) <= high and (kind == "phone" or (odd + sum(digits[::-2])) % 10 == 0):
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], pii.BASE_KINDS.index(s[0])))


def test_base_spans_equal_plain_patterns():
    random.seed(6)
    parts = ["a", "é", "@", ".", "-", "+", "_", " ", "1", "23", "255", "4111 1111 1111 1111", "x@y.zz", "(", ")", "10.0.0.1", "+1 555", "\n"]
    for _ in range(20000):
        text = "".join(random.choices(parts, k=random.randrange(1, 14)))
        assert [s[:3] for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS] == plain(text), text


def test_checksums_and_context():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    assert [s.kind for s in pii.find_spans("bank account GB82 WEST 1234 5698 7654 32 please")] == ["iban"]
    assert pii.find_spans("bank account GB83 WEST 1234 5698 7654 32 please") == []
    assert [s.kind for s in pii.find_spans("social security 123-45-6789")] == ["national_id"]
    assert pii.find_spans("part 123-45-6789") == []


def test_account_numbers_end_before_the_next_word():
    def found(text):
        return [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"]

    spanish, belgian = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034"
    assert found(f"IBAN {spanish} BIC CAIXESBB") == [spanish]
    assert found(f"{belgian} EUR 120") == [belgian]
    assert found("BE68539007547034 12 May") == ["BE68539007547034"]
    assert found(f"{belgian} BANK {spanish} {belgian}") == [belgian, spanish, belgian]
    assert found(f"AB12 3456 7891 {belgian} A") == [belgian]
    unlisted = "ZZ" + next(f"{k:02}" for k in range(2, 99) if pii.mod97(f"ZZ{k:02}539007547034")) + " 5390 0754 7034"
    assert found(f"{unlisted} EUR 120") == [unlisted]


def test_masking_and_odd_rows(documents):
    rows = [(1, "write to é.x@mail.test now"), (1, "write to é.x@mail.test now"), (None, None), (3, ""), (4, "9" * 50_000)]
    got = pii.personal_data(documents(rows)).collect()
    assert [r.text for r in got] == ["write to é[email] now"] * 2 + [None, "", "9" * 50_000]
    assert [len(r.spans) for r in got] == [1, 1, 0, 0, 0]
    assert pii.personal_data(documents([])).count() == 0
