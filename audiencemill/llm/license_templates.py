"""Templates for the licence scanner: SPDX tags, notices, file headers and standard licence texts.

The long texts are stored in ``licenses/``, as published by their licence stewards.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference ``text`` to match, with its ``license`` (SPDX identifier) and ``category``."""

    license: str
    category: str
    text: str


CATEGORIES = RESTRICTED, COPYLEFT, PERMISSIVE = "restricted", "copyleft", "permissive"
# "All rights reserved" grants no rights. It also precedes many licences, which take precedence.
NO_LICENSE = "LicenseRef-All-Rights-Reserved"
# Keywords that cause any notice to be classified as restricted.
RESTRICTIVE_KEYWORDS = "NonCommercial NC NoDerivatives NoDerivs ND"

# Maps (SPDX identifier, category) to the names used for the licence in notices.
_LICENSE_NAMES = {
    ("MIT", PERMISSIVE): ["the MIT License"],
    ("MIT-0", PERMISSIVE): ["the MIT No Attribution License"],
    ("ISC", PERMISSIVE): ["the ISC License"],
    ("Zlib", PERMISSIVE): ["the zlib License"],
    ("Unlicense", PERMISSIVE): [],
    ("BSL-1.0", PERMISSIVE): ["the Boost Software License, Version 1.0"],
    ("Apache-2.0", PERMISSIVE): [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ],
    ("Apache-1.1", PERMISSIVE): ["the Apache License, Version 1.1"],
    ("BSD-2-Clause", PERMISSIVE): ["the BSD 2-Clause License"],
    ("BSD-3-Clause", PERMISSIVE): ["the BSD 3-Clause License"],
    ("BSD-4-Clause", PERMISSIVE): ["the BSD 4-Clause License"],
    ("CC0-1.0", PERMISSIVE): ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    ("MPL-2.0", COPYLEFT): ["the Mozilla Public License, version 2.0"],
    ("MPL-1.1", COPYLEFT): ["the Mozilla Public License, version 1.1"],
    ("EPL-2.0", COPYLEFT): ["the Eclipse Public License, version 2.0"],
    ("EPL-1.0", COPYLEFT): ["the Eclipse Public License, version 1.0"],
    ("ODbL-1.0", COPYLEFT): ["the Open Database License"],
}
# Maps each GNU licence abbreviation to its title and versions.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["3", "2", "1"]),
    "LGPL": ("GNU Lesser General Public License", ["3", "2.1"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GFDL": ("GNU Free Documentation License", ["1.3", "1.2"]),
}
_GNU_VERSIONS = [
    *(
        (f"{abbrev}-{float(v)}", title, v)
        for abbrev, (title, versions) in _GNU_LICENSES.items()
        for v in versions
    ),
    *(
        ("LGPL-2.0", f"GNU {variant} General Public License", "2")
        for variant in ("Library", "Lesser")
    ),
]
# Category and title of each Creative Commons licence, followed by the jurisdiction of each version.
_CREATIVE_COMMONS = {
    "BY": (PERMISSIVE, "Attribution"),
    "BY-SA": (COPYLEFT, "Attribution-ShareAlike"),
    "BY-NC": (RESTRICTED, "Attribution-NonCommercial"),
    "BY-ND": (RESTRICTED, "Attribution-NoDerivatives"),
    "BY-NC-SA": (RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
}
_CC_JURISDICTIONS = {
    "4.0": "International",
    "3.0": "Unported",
    "2.5": "Generic",
    "2.0": "Generic",
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Published licence texts and file headers, with copyright lines removed.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {title} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""
_GNU_DISCLAIMER = """ This {work} is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the {title} for more details."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by the
organization."""


def _iter_licenses() -> Iterator[tuple[str, str, list[str]]]:
    """Yield (licence ID, category, names used in notices) for each supported licence."""
    yield from ((*key, names) for key, names in _LICENSE_NAMES.items())
    for license_id, title, version in _GNU_VERSIONS:
        yield license_id, COPYLEFT, [f"the {title}, version {version}"]
    for abbrev, (category, title) in _CREATIVE_COMMONS.items():
        for version, jurisdiction in _CC_JURISDICTIONS.items():
            version_title = (
                title if version == "4.0" else title.replace("Derivatives", "Derivs")
            )
            full_name = (
                f"a Creative Commons {version_title} {version} {jurisdiction} License"
            )
            yield f"CC-{abbrev}-{version}", category, [
                f"CC {abbrev} {version}",
                full_name,
            ]
        if category == RESTRICTED:
            yield f"CC-{abbrev}", category, [
                f"CC {abbrev}",
                f"a Creative Commons {title} License",
            ]


def _iter_standard_texts() -> Iterator[tuple[str, str]]:
    for path in sorted(
        (files(__package__) / "licenses").iterdir(), key=lambda path: path.name
    ):
        yield path.name.removesuffix(".txt"), path.read_text(encoding="utf-8").strip()
    for license_id, title, version in _GNU_VERSIONS:
        for work_type in ("program", "library") if "Public" in title else ():
            for header in (_GNU_GRANT, _GNU_GRANT + _GNU_DISCLAIMER):
                yield license_id, header.format(
                    work=work_type, title=title, version=version
                )
    yield "BSD-2-Clause", _BSD.format("")
    yield "BSD-4-Clause", _BSD.format(f"3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}")
    yield "Unlicense", _UNLICENSE_OPENING
    yield "BSD-3-Clause", _BSD.format(f"3. {_BSD_ENDORSEMENT}")
    yield "ISC", _ISC
    yield "MIT", _MIT
    yield "Apache-2.0", _APACHE_HEADER
    yield "MPL-2.0", _MPL_HEADER


def _templates() -> Iterator[LicenseTemplate]:
    categories = {}
    for license_id, category, names in _iter_licenses():
        categories[license_id] = category
        for name in names:
            yield from (
                LicenseTemplate(license_id, category, f"{prefix} {name}")
                for prefix in _NOTICE_PREFIXES
            )
    for license_id, category in categories.items():
        yield LicenseTemplate(
            license_id, category, f"SPDX-License-Identifier: {license_id}"
        )
    yield LicenseTemplate(NO_LICENSE, RESTRICTED, "All rights reserved")
    for license_id, text in _iter_standard_texts():
        yield LicenseTemplate(license_id, categories[license_id], text)


TEMPLATES = tuple(_templates())
