"""Built-in licence templates, keyed by SPDX identifier where one exists.

``licence_texts/`` contains the published text of short licences and standard file headers. One-line
notices are generated by combining common phrases with each licence's known names.
"""

from __future__ import annotations

from importlib.resources import files

LICENCE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Zlib": ["zlib License"],
}
# Phrases that precede a licence name. A long phrase dominates the score when the name is short, so
# the template would also match notices that name a different licence.
SHORT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)
LONG_PHRASES = ("This work is licensed under", "This project is licensed under")
NOTICE_SENTENCES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
# The standard file header recommended by the GNU licences.
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either {version} of the License, or (at your
option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details.

You should have received a copy of the {name} along with this program.
"""
OTHER_LICENCE = "Other"


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in (licence, text) pairs. ``Other`` covers notices of unknown licences."""
    templates = [(OTHER_LICENCE, f"{phrase} the") for phrase in LONG_PHRASES]
    templates += NOTICE_SENTENCES.items()
    for entry in (files(__package__) / "licence_texts").iterdir():
        templates.append(
            (entry.name.removesuffix(".txt"), entry.read_text(encoding="utf-8"))
        )
    for licence, names in LICENCE_NAMES.items():
        aliases = [licence, *(f"the {name}" for name in names)]
        phrases = SHORT_PHRASES + LONG_PHRASES
        templates += [
            (licence, f"{phrase} {name}") for phrase in phrases for name in aliases
        ]
        templates.append((licence, f"SPDX-License-Identifier: {licence}"))
        if names[0].startswith("GNU"):
            name, version = names[0].split(", ")
            templates.append((licence, GNU_HEADER.format(name=name, version=version)))
    return sorted(templates)
