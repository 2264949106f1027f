"""Text templates for detecting common licenses by name, SPDX tag or standard notice."""

from typing import NamedTuple

# Ordered from lowest to highest precedence. Any license grant overrides "all rights reserved".
LICENSE_CATEGORIES = ("reserved", "permissive", "copyleft", "restricted")


class Template(NamedTuple):
    """A license text pattern that allows up to ``gap`` extra words within a match.

    Templates in a ``family`` differ by only a few words, so only the best match at a given
    location counts. A full notice has an ``opening``, the part that identifies the license being
    granted. ``names_others`` marks a clause that references other licenses without granting them.
    """

    license: str
    terms: str
    text: str
    family: str | None = None
    gap: int = 0
    opening: "Template | None" = None
    names_others: bool = False


# Maps each SPDX identifier to its license category, followed by its common names.
_LICENSE_NAMES = {
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License"),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 license",
    ),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause", "3-Clause BSD"),
    "BSL-1.0": ("permissive", "Boost Software License"),
    "CC0-1.0": ("permissive", "CC0 1.0", "Creative Commons Zero"),
    "EPL-2.0": (
        "copyleft",
        "Eclipse Public License 2.0",
        "Eclipse Public License v. 2.0",
    ),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, Version 1.3"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GNU General Public License v2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GNU General Public License v3",
    ),
    "ISC": ("permissive", "the ISC License"),
    "LGPL-2.1": ("copyleft", "Lesser General Public License v2.1"),
    "LGPL-3.0": ("copyleft", "Lesser General Public License, version 3"),
    "MIT": (
        "permissive",
        "the MIT License",
        "under MIT License",
        "MIT License Copyright",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    "Unlicense": (
        "permissive",
        "free and unencumbered software released into the public domain",
    ),
}

# Creative Commons variants as (abbreviation, full name, license category).
_CREATIVE_COMMONS_VARIANTS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
_LICENSE_NAMES |= {
    f"CC-{abbrev}-{version}": (
        category,
        f"CC {abbrev} {version}",
        f"Commons {full_name} {version}",
    )
    for abbrev, full_name, category in _CREATIVE_COMMONS_VARIANTS
    for version in ("3.0", "4.0")
}

# Opening phrases of the standard notices, which are often quoted on their own.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met"""
_BSD_NON_ENDORSEMENT_CLAUSE = """may be used to endorse or promote products derived from this software without
specific prior written permission"""
_GNU = """free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License"""

# GNU notices that grant a single license version only.
_GNU_VERSION_ONLY = (
    _GNU.replace(", either version {} of the License", "; version {}"),
    """free software; you can redistribute it and/or modify it under the terms of the GNU {} Public
    License version {} as published by the Free Software Foundation""",
)

# Clauses in a license's full text that reference other licenses.
_CROSS_REFERENCES = {
    "GPL-3.0": """Use with the GNU Affero General Public License. Notwithstanding any other
    provision of this License, you have permission to link or combine any covered work with a work
    licensed under version 3 of the GNU Affero General Public License into a single combined work,
    and to convey the resulting work. The terms of this License will continue to apply to the part
    which is the covered work, but the special requirements of the GNU Affero General Public
    License, section 13, concerning interaction through a network""",
    "MPL-2.0": """Secondary License means either the GNU General Public License, Version 2.0, the
    GNU Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version
    3.0, or any later versions of those licenses.""",
}

# Full text of the standard notices.
_FULL_MIT = f"""{_MIT}, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_FULL_ISC = f"""{_ISC}, provided that the above copyright notice and this permission notice appear
in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_FULL_APACHE = f"""{_APACHE} http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""
_BSD_CLAUSES = f"""{_BSD}:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_FULL_BSD_2 = f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"
_FULL_BSD_3 = f"""{_BSD_CLAUSES}
3. Neither the name of the copyright holder nor the names of its contributors {_BSD_NON_ENDORSEMENT_CLAUSE}.
{_BSD_DISCLAIMER}"""
_FULL_GNU = """This {work} is {opening}, or (at your option) any later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name}
Public License for more details.
You should have received a copy of the GNU {name} Public License along with this {work}. If not,
{source}."""

_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.0", "Lesser General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_GNU_CONTACT_VARIANTS = (
    "see <https://www.gnu.org/licenses/>",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA "
    "02110-1301 USA",
)


def _build_gnu_texts(name: str, version: str) -> list[str]:
    """Return a GNU license's opening phrase, followed by every variant of its full notice."""
    opening = _GNU.format(name, version)
    return [opening] + [
        _FULL_GNU.format(opening=opening, name=name, work=work_type, source=contact)
        for work_type in ("program", "library")
        for contact in _GNU_CONTACT_VARIANTS
    ]


def _build_notice_templates(
    spdx_id: str,
    category: str,
    texts: list[str],
    family: str | None = None,
    gap: int = 0,
) -> list[Template]:
    """Build templates for an opening phrase (the first of ``texts``) and its full notices.

    Each template allows 25% extra words, since copies add text and fill in the copyright holder's
    name. A nonzero ``gap`` overrides this limit for the opening only.
    """
    first, *full_notices = (
        Template(spdx_id, category, t, family, len(t.split()) // 4) for t in texts
    )
    opening = first._replace(gap=gap or first.gap)
    return [opening, *(notice._replace(opening=opening) for notice in full_notices)]


TEMPLATES = (
    *(
        Template(spdx_id, category, text)
        for spdx_id, (category, *names) in _LICENSE_NAMES.items()
        for text in (*names, f"License-Identifier: {spdx_id}")
    ),
    *_build_notice_templates("MIT", "permissive", [_MIT, _FULL_MIT]),
    *_build_notice_templates("ISC", "permissive", [_ISC, _FULL_ISC]),
    *_build_notice_templates("Apache-2.0", "permissive", [_APACHE, _FULL_APACHE]),
    *_build_notice_templates("BSD-2-Clause", "permissive", [_BSD, _FULL_BSD_2], "BSD"),
    *_build_notice_templates(
        "BSD-3-Clause",
        "permissive",
        [f"{_BSD} {_BSD_NON_ENDORSEMENT_CLAUSE}", _FULL_BSD_3],
        "BSD",
        gap=100,
    ),
    *(
        template
        for spdx_id, name, version in _GNU_LICENSES
        for template in _build_notice_templates(
            spdx_id, "copyleft", _build_gnu_texts(name, version), "GNU"
        )
    ),
    *(
        Template(spdx_id, "copyleft", notice.format(name, version), "GNU", gap=2)
        for spdx_id, name, version in _GNU_LICENSES
        for notice in _GNU_VERSION_ONLY
    ),
    *(
        Template(spdx_id, "copyleft", clause, names_others=True)
        for spdx_id, clause in _CROSS_REFERENCES.items()
    ),
    Template("All-Rights-Reserved", "reserved", "All rights reserved"),
)
