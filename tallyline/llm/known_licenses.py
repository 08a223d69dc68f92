"""Reference texts of well-known licences and licence notices, keyed by SPDX identifier."""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.tables import create_literal_df

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.
"""

# Full texts of short licences and standard headers of long ones. Additional full texts are in license_texts/.
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "AGPL-3.0": _GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version=3),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "LGPL-3.0": _GNU_HEADER.format(name="GNU Lesser General Public License", version=3),
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
""",
}

# These mark the start of trailing text after a licence's terms, such as how to apply it, which is often omitted.
_END_OF_TERMS_MARKERS = (
    "END OF TERMS AND CONDITIONS",
    "APPENDIX: How to apply",
    "How to Apply These Terms",
    "For more information, please refer to",
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Licence families as (SPDX identifier prefix, category, versions, names used in notices).
_FAMILIES = [
    ("0BSD", "permissive", [""], ["BSD Zero Clause License"]),
    ("AGPL", "copyleft", ["3.0"], ["GNU AGPL", "GNU Affero General Public License"]),
    ("Apache", "permissive", ["2.0"], ["Apache License"]),
    (
        "BSD-2-Clause",
        "permissive",
        [""],
        ["BSD 2-Clause License", "Simplified BSD License"],
    ),
    ("BSD-3-Clause", "permissive", [""], ["BSD 3-Clause License", "New BSD License"]),
    ("CC-BY", "permissive", ["3.0", "4.0"], ["Creative Commons Attribution"]),
    (
        "CC-BY-NC",
        "non_commercial",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-NonCommercial"],
    ),
    (
        "CC-BY-NC-ND",
        "non_commercial",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-NonCommercial-NoDerivatives"],
    ),
    (
        "CC-BY-NC-SA",
        "non_commercial",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-NonCommercial-ShareAlike"],
    ),
    (
        "CC-BY-ND",
        "no_derivatives",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-NoDerivatives"],
    ),
    (
        "CC-BY-SA",
        "copyleft",
        ["3.0", "4.0"],
        ["Creative Commons Attribution-ShareAlike"],
    ),
    ("CC0", "public_domain", ["1.0"], ["Creative Commons Zero"]),
    ("GPL", "copyleft", ["2.0", "3.0"], ["GNU GPL", "GNU General Public License"]),
    ("ISC", "permissive", [""], ["ISC License"]),
    (
        "LGPL",
        "copyleft",
        ["2.1", "3.0"],
        ["GNU LGPL", "GNU Lesser General Public License"],
    ),
    ("MIT", "permissive", [""], ["MIT License", "MIT License (MIT)"]),
    ("MPL", "copyleft", ["2.0"], ["Mozilla Public License"]),
    ("Unlicense", "public_domain", [""], []),
    ("Zlib", "permissive", [""], ["zlib License"]),
]

# A one-line notice combines one phrase from each list, followed by a licence name.
_NOTICE_PARTS = (
    [
        "",
        "This content is",
        "This file is",
        "This project is",
        "This software is",
        "This work is",
    ],
    ["available under", "distributed under", "licensed under", "released under"],
    ["", "a", "the", "the terms of the"],
)


def build_license_catalogue(spark: SparkSession) -> DataFrame:
    """Build a catalogue with one (``license_id``, ``category``, ``text``) row per licence text or notice variant."""
    prefixes = F.lit(
        ["SPDX-License-Identifier:", *map(" ".join, product(*_NOTICE_PARTS))]
    )
    rows = [(ALL_RIGHTS_RESERVED, "proprietary", [], [""], ["All rights reserved."])]
    for family, category, versions, titles in _FAMILIES:
        for version in versions:
            license_id = f"{family}-{version}".rstrip("-")
            names = _get_name_variants([family, *titles], version)
            headings = ["", *titles, *[f"The {title}" for title in titles or [family]]]
            rows.append(
                (license_id, category, names, headings, _get_text_variants(license_id))
            )
    schema = "license_id string, category string, names array<string>, headings array<string>, texts array<string>"
    licenses = create_literal_df(spark, rows, schema)
    texts = F.transform(
        "texts",
        lambda text: F.transform(
            "headings", lambda heading: F.concat_ws("\n", heading, text)
        ),
    )
    notices = F.transform(
        "names",
        lambda name: F.transform(
            prefixes, lambda prefix: F.concat_ws(" ", prefix, name)
        ),
    )
    return licenses.select(
        "license_id",
        "category",
        F.explode(F.flatten(F.concat(texts, notices))).alias("text"),
    )


def _get_text_variants(license_id: str) -> list[str]:
    """Return a licence's short text or header, plus its full text with and without the section after the terms."""
    variants = [LICENSE_TEXTS[license_id]] if license_id in LICENSE_TEXTS else []
    license_file = files(__package__) / "license_texts" / f"{license_id}.txt"
    if license_file.is_file():
        text = license_file.read_text(encoding="utf-8")
        variants += [
            text,
            *[
                text.partition(marker)[0]
                for marker in _END_OF_TERMS_MARKERS
                if marker in text
            ],
        ]
    return variants


def _get_name_variants(titles: list[str], version: str) -> list[str]:
    if not version:
        return titles
    version_variants = sorted({version, version.removesuffix(".0")})
    suffixes = [
        *map(" ".join, product(["", "v", "version"], version_variants)),
        f"{version} International License",
    ]
    return list(map(" ".join, product(titles, [*suffixes, f"{version} License"])))
