import random
import re

from quern.llm import personal
from tests.llm.rows import documents, frame, prose

# All addresses and numbers below are made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for turn, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), turn, kind, m.end()))
    return [(k, s, e) for s, _, k, e in sorted(out)]


def texts():
    rng = random.Random(6)
    bits = [
        "a@b.c-d_e@f.gh", "x.y+z%1@mail-2.example.com.", "@a.b", "a@b", "a@@b.c@d.e", "1.2.3.4.5.6.7.8", "256.1.1.1", "00010.0.0.255", "1.2.3",
        "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111-", "41111111111111110000000000", "+1 (310) 555-4510", "+1 (((", "+12",
        "+44.20.7946.0958)", "+1 310 555 4510 and 2", "(310) 555-4510", "310-555-4511 ", "😀 é", "++1 2345678901", "\n", "12 34",
    ]
    made = [" ".join(rng.choices(bits, k=rng.randint(1, 9))) for _ in range(150)] + ["".join(rng.choices(bits, k=5)) for _ in range(150)]
    return made + bits + ["1" * 20_000, "a" * 20_000 + "@", "a@b" + ".c" * 20_000, "1.2.3.4 " * 3000, "+1" + "(" * 20_000]


def test_base_spans_match_plain_patterns(spark):
    rows = documents() + [(1000 + i, t, None, None, None) for i, t in enumerate(texts())]
    got = personal.personal_spans(frame(spark, rows)).collect()
    found = [(r["doc_id"], [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["base"]]) for r in got]
    assert sorted(found, key=repr) == sorted([(r[0], plain_spans(r[1])) for r in rows], key=repr)
    by_id = {r[0]: r[1] or "" for r in rows}
    assert all(by_id[r["doc_id"]][s["start"] : s["end"]] == s["value"] for r in got if r["doc_id"] is not None for s in r["spans"])


def test_classifier_adds_real_looking_spans_and_leaves_prose_alone(spark):
    rng = random.Random(7)
    rows = [(i, f"{prose(rng, 20)} call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {prose(rng, 5)}", "en", "s", 1) for i in range(80)]
    rows += [(100 + i, f"{prose(rng, 9)} phone: ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {prose(rng, 5)}", "en", "s", 1) for i in range(20)]
    rows += [(200 + i, f"{prose(rng, 9)} part{rng.randint(10**15, 10**16)}x {prose(rng, 5)}", "en", "s", 1) for i in range(60)]
    got = {r["doc_id"]: r["spans"] for r in personal.personal_spans(frame(spark, rows)).collect()}
    assert all(len(got[i]) == 1 for i in range(80))
    assert [[(s["kind"], s["base"]) for s in got[i]] for i in range(100, 120)] == [[("phone", False)]] * 20
    assert not [s for i in range(200, 260) for s in got[i] if not s["base"]]


def test_secrets_are_found_by_their_votes(spark):
    """Made-up keys and passwords in assignments, beside long words, file names and numbers that are none."""
    rng = random.Random(9)
    key = lambda n, of="0123456789abcdef": "".join(rng.choices(of, k=n))
    assigned = [lambda: (f'token = "{k}"', k) if (k := key(40)) else None, lambda: (f"api_key: {k}", k) if (k := "AKIA" + key(16, "ABCDEFGH234567")) else None, lambda: (f"password={k}", k) if (k := "-".join(rng.choice("kmpqx") + key(1, "23456789") for _ in range(4))) else None]
    rows, want = [], {}
    for i in range(90):
        text, want[i] = assigned[i % 3]()
        rows.append((i, f"{prose(rng, 20)} {text} {prose(rng, 5)}", "en", "s", 1))
    plain = ["a key moment", "token: none", "the-annual-report-of-2026-03-04.txt", "x" * 50, "the password is", "keys=1,2"]
    rows += [(100 + i, f"{prose(rng, 9)} {plain[i % 6]} {prose(rng, 5)}", "en", "s", 1) for i in range(60)]
    got = {r["doc_id"]: [(s["kind"], s["value"], s["base"]) for s in r["spans"]] for r in personal.personal_spans(frame(spark, rows)).collect()}
    assert {i: got[i] for i in range(90)} == {i: [("secret", v, False)] for i, v in want.items()}
    assert not any(got[100 + i] for i in range(60))


def test_reliabilities_are_recovered_from_agreement():
    rng, counts, real = random.Random(5), {}, {}
    right = (0.95, 0.9, 0.7, 0.85)
    for _ in range(20_000):
        truth = rng.random() < 0.4
        votes = tuple((1 if (rng.random() < p) == truth else -1) for p in right)
        counts[votes] = counts.get(votes, 0) + 1
        real[votes] = real.get(votes, 0) + truth
    belief = personal.estimate(counts)
    wrong = sum(abs(belief[v] * n - real[v]) for v, n in counts.items()) / 20_000
    assert wrong < 0.03


def test_empty_table(spark):
    assert personal.personal_spans(frame(spark, [])).count() == 0
