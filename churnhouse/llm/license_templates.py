"""Notice templates for well-known licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license's SPDX identifier and a phrase that identifies it."""

    license: str
    text: str


# Short notices and distinctive sentences from the published license texts.
_LICENSE_PHRASES = {
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "may be used to endorse or promote products derived from this software without specific prior written "
        "permission",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ],
    "MPL-2.0": [
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": [
        "under CC0 1.0",
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
}

# The GNU licenses with their versions, and the conditions that Creative Commons licenses combine.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
}
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]


def standard_templates() -> list[Template]:
    """Return templates for common software and content licenses and the "All rights reserved" notice."""
    phrases = dict(_LICENSE_PHRASES)
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            phrases[f"{family}-{float(version)}"] = [
                f"{name}, version {version}",
                f"{name} as published by the Free Software Foundation, either version {version}",
            ]
    for code in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            phrases[f"CC-{code}-{version}"] = [
                f"CC {code} {version}",
                f"Creative Commons {'-'.join(map(_CC_CONDITIONS.get, code.split('-')))} {version}",
                f"creativecommons.org/licenses/{code}/{version}",
            ]
    return [
        Template(identifier, text)
        for identifier, texts in phrases.items()
        for text in (*texts, f"SPDX-License-Identifier: {identifier}")
    ]
