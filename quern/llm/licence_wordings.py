"""Wordings of common licences by SPDX identifier: full texts, file headers and short notices."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

#: Names that follow "licensed under the".
NAMES = {
    "Apache-1.1": ("Apache License, Version 1.1", "Apache License 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0 Universal License",),
}
GNU = {"GPL": ("", "1.0 2.0 3.0"), "LGPL": ("Lesser ", "2.0 2.1 3.0"), "AGPL": ("Affero ", "3.0")}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
#: Openings common to all notices.  They name no licence, and keep notices that share only them from matching.
OPENINGS = ("Licensed under the", "under the terms of the", "SPDX-License-Identifier:")


def wordings() -> Iterator[tuple[str, str]]:
    """Pairs of licence and wording; an opening has an empty licence."""
    yield from (("", text) for text in OPENINGS)
    names = [(licence, name) for licence, several in NAMES.items() for name in several]
    for short, (kind, versions) in GNU.items():
        first = f"{short}-{versions.split()[0]}"  # a notice without a version allows any, from the first on
        names += [(first, f"GNU {kind}General Public License"), (first, f"GNU {short}")]
        for version in versions.split():
            number = version.removesuffix(".0")
            names += [(f"{short}-{version}", f"GNU {kind}General Public License{said}{number}") for said in (", version ", " v")]
            names += [(f"{short}-{version}", f"GNU {short} {said}{number}") for said in ("version ", "v")]
            yield f"{short}-{version}", HEADER.format(kind, number)
    for licence, name in names:
        for opening in OPENINGS[:-1]:
            yield licence, f"{opening} {name}."
    for kind, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            licence, place = f"CC-{kind}-{version}", {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
            names.append((licence, ""))
            yield licence, f"Licensed under CC {kind} {version}."
            yield licence, f"This work is licensed under a Creative Commons {name} {version} {place} License."
    for licence in dict(names):
        yield licence, f"SPDX-License-Identifier: {licence}"
    yield "MIT", "Released under the MIT License."
    yield "Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    yield "MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    for file in sorted(files("quern.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
