import random
from importlib.resources import files

import pytest

from quern.llm.licences import NOTICES, WORD, Templates, bigrams, licence_notices
from tests.llm.rows import documents, frame, prose


KNOWN = [(name, bigrams(notice)) for name, notice in NOTICES]


def plain(text, least=0.8):
    """The best score over all windows, for each licence.  Of the windows with one start the best counts,
    and of those with its end the best again; the best notice of a place counts."""
    words, windows = WORD.findall((text or "").lower()), set()
    pairs = list(zip(words, words[1:]))
    for name, known in KNOWN:
        inside = [k for k, pair in enumerate(pairs) if pair in known]

        def dice(i, j):
            part = set(pairs[i:j])
            return 2 * len(part & known) / (len(part) + len(known))

        for i in inside if len(inside) >= len(known) / 2 else ():
            j = max((k + 1 for k in inside if k >= i), key=lambda j: (dice(i, j), -j))
            start = max((k for k in inside if k < j), key=lambda k: (dice(k, j), k))
            if dice(start, j) >= least:
                windows.add((-dice(start, j), -len(known), name, start, j))
    found, owner = {}, {}
    for score, _, name, i, j in sorted(windows):
        if 2 * sum(owner.get(k, name) != name for k in range(i, j)) <= j - i:
            found.setdefault(name, -score)
            owner = {k: name for k in range(i, j)} | owner
    return sorted((name, score) for name, score in found.items() if name)


def test_notices_match_brute_force(spark):
    rng, rows = random.Random(4), documents()
    short = [text for _, text in NOTICES if len(text) < 400]  # all windows of a full text would take too long
    for i in range(120):
        words = rng.choice(short).split(" ")
        for _ in range(rng.randint(0, 3)):  # made-up variants
            words.insert(rng.randint(0, len(words)), rng.choice(["the", "Copyright", "2020", "x"]))
        cut = rng.randint(1, len(words))
        rows.append((600 + i, f"{prose(rng, 9)}\n{' '.join(words[:cut])}{rng.choice([' ', chr(10)])}{' '.join(words[cut:])}\n\n{prose(rng, 30)}", None, None, None))
    got = [(r["doc_id"], [tuple(x) for x in r["licences"]]) for r in licence_notices(frame(spark, rows)).collect()]
    want = [(r[0], plain(r[1])) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr) and sum(bool(w[1]) for w in want) > 50


def test_no_templates_and_no_rows(spark):
    assert Templates([], 0.8).found("Released under the MIT License.") == {}
    assert licence_notices(frame(spark, [])).count() == 0


def test_notices_amid_other_text():
    find = Templates(NOTICES, 0.8).found
    assert find("Copyright 2020 Ann Lee. Released under the MIT License.") == {"MIT": 1.0}  # a made-up name
    assert find("Some words first.\nThis work is licensed under the GNU General\nPublic License, version 3. More words\nfollow here.") == {"GPL-3.0": 1.0}
    assert find("one two Licensed under CC BY 4.0. three Released under\n\nthe MIT License. four") == {"CC-BY-4.0": 1.0, "MIT": 1.0}
    assert Templates([("X", "Unlicensed")], 0.8).found("it is unlicensed text") == {"X": 1.0}


@pytest.mark.parametrize("text, licence", [
    ("Licensed under the MIT License.", "MIT"),
    ("You may use it under the terms of the ISC license", "ISC"),
    ("Distributed under the BSD 2-Clause License", "BSD-2-Clause"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("Our code is licensed under the Mozilla Public License 2.0", "MPL-2.0"),
    ("The text is licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"),
    ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("Use it under the terms of the agreement. SPDX-License-Identifier: Zlib", None),
])
def test_usual_notices(text, licence):
    assert list(Templates(NOTICES, 0.8).found(text)) == [licence] * bool(licence)


def test_full_texts_are_told_apart():
    find = Templates(NOTICES, 0.8).found
    for file in files("quern.llm").joinpath("licence_texts").iterdir():
        got = find(f"Some project\n\n{file.read_text()}\nand more")
        assert max(got, key=got.get) == file.name.removesuffix(".txt") and len(got) == 1, (file.name, got)
