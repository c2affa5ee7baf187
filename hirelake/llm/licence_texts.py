"""The built-in licence catalogue: full texts, standard headers and notices.

Texts not defined here are stored verbatim in ``licence_files``, named by SPDX identifier.
"""

from importlib.resources import files

# Licence texts and headers, as published by their stewards.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
LICENCE_TEXTS = {
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": BSD.format(third_clause=""),
    "BSD-3-Clause": BSD.format(third_clause=BSD_THIRD_CLAUSE),
    "ISC": ISC,
    "MIT": MIT,
    "MPL-2.0": MPL_HEADER,
}

# Licence categories, from least to most restrictive.
LICENCE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)
# (SPDX identifier, category, name, version) for each licence.
LICENCES = (
    ("AGPL-3.0", "copyleft", "GNU Affero General Public License", "3"),
    ("Apache-2.0", "permissive", "Apache License", "2.0"),
    ("BSD-2-Clause", "permissive", "BSD 2-Clause License", ""),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause License", ""),
    ("CC-BY-4.0", "permissive", "Creative Commons Attribution", "4.0"),
    ("CC-BY-NC-4.0", "restricted", "Creative Commons Attribution-NonCommercial", "4.0"),
    ("CC-BY-ND-4.0", "restricted", "Creative Commons Attribution-NoDerivatives", "4.0"),
    ("CC-BY-SA-4.0", "copyleft", "Creative Commons Attribution-ShareAlike", "4.0"),
    ("CC0-1.0", "public-domain", "Creative Commons Zero", "1.0"),
    ("GPL-2.0", "copyleft", "GNU General Public License", "2"),
    ("GPL-3.0", "copyleft", "GNU General Public License", "3"),
    ("ISC", "permissive", "ISC License", ""),
    ("LGPL-3.0", "copyleft", "GNU Lesser General Public License", "3"),
    ("MIT", "permissive", "MIT License", ""),
    ("MPL-2.0", "copyleft", "Mozilla Public License", "2.0"),
    ("Unlicense", "public-domain", "Unlicense", ""),
)
# Common opening phrases of a one-line licence notice.
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = ("licensed under", "released under", "distributed under")
# The text after this marker only explains how to apply the licence and is often omitted.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def read_licence_file(spdx_id: str) -> str | None:
    """Return a licence's text from ``licence_files``, or None if it has no file."""
    file = files(__package__) / "licence_files" / f"{spdx_id}.txt"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def load_built_in_catalogue() -> list[tuple[str, str, str]]:
    """Return (licence, terms, text) for every text variant the scan recognizes by default."""
    entries = [
        ("LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved.")
    ]
    # A header embedded in a longer text can only be matched one paragraph at a time.
    entries.append(("Apache-2.0", "permissive", APACHE_HEADER.split("\n\n")[0]))
    for spdx_id, category, name, version in LICENCES:
        aliases = [spdx_id, f"the {spdx_id} license", f"the {name} {version}"]
        if version:
            aliases += [
                f"the {name}, version {version}",
                f"a {name} {version} International License",
            ]
        texts = [f"SPDX-License-Identifier: {spdx_id}"]
        texts += [
            f"{subject} {verb} {alias}"
            for subject in NOTICE_SUBJECTS
            for verb in NOTICE_VERBS
            for alias in aliases
        ]
        if spdx_id in LICENCE_TEXTS:
            titles = ("", name, f"The {name}", f"The {name} ({spdx_id})")
            texts += [title + LICENCE_TEXTS[spdx_id] for title in titles]
        if full_text := read_licence_file(spdx_id):
            body, end_marker, _ = full_text.partition(END_OF_TERMS)
            texts += [full_text, body + end_marker, body] if end_marker else [full_text]
        entries += [(spdx_id, category, text) for text in texts]
    return entries
