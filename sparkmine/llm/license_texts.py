"""Public licence texts, and the headers and one-line notices that files carry instead of them.

Copyright statements are left out of the short texts: the canonical form drops them.  The
long texts lie in the folder ``licenses_full``, one file a licence.
"""

import pkgutil
import re

WARRANTY_MIT = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

{WARRANTY_MIT}"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_0 = ISC.replace(
    ", provided that the above copyright notice and this permission notice appear in all copies.", "."
).replace("\ngranted.", " granted.")

BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_2 = f"{BSD_CONDITIONS}\n\n{BSD_WARRANTY}"

BSD_3 = f"""{BSD_CONDITIONS}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

{BSD_WARRANTY}"""

BSD_3_REGENTS = (
    BSD_3.replace("name of the copyright holder", "name of the University")
    .replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "REGENTS AND CONTRIBUTORS")
    .replace("COPYRIGHT HOLDER OR CONTRIBUTORS", "REGENTS OR CONTRIBUTORS")
)

FULL_TEXTS = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "CC0-1.0"]
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# The Free Software Foundation moved; copies of its licences and headers name the address of their time.
FSF_ADDRESS = r"51 Franklin Street,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
FSF_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
]


def full_texts(name: str) -> set[str]:
    """The text of licence ``name`` as it is spread: with and without the advice after its terms, by address."""
    text = pkgutil.get_data(__package__, f"licenses_full/{name}.txt").decode()
    terms = text.split(END_OF_TERMS)[0]
    copies = {text, terms, terms + END_OF_TERMS} if END_OF_TERMS in text else {text}
    return {re.sub(FSF_ADDRESS, address, copy) for copy in copies for address in FSF_ADDRESSES}


APACHE_TERMS = """under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at"""
APACHE_URL = "http://www.apache.org/licenses/LICENSE-2.0"
APACHE_WARRANTY = """Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
for the specific language governing permissions and limitations under the License."""
APACHE_FOUNDATION = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See
the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this
file to you"""
MPL_2_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

GNU_LICENSES = [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]


def apache_headers() -> list[str]:
    """The header of Apache-licensed files: its first paragraph, with the address, and all in one."""
    return [
        " ".join([start, APACHE_TERMS, *rest])
        for start in ("Licensed", APACHE_FOUNDATION)
        for rest in ([], [APACHE_URL], [APACHE_URL, APACHE_WARRANTY])
    ]


def gnu_headers(kind: str, version: str) -> list[str]:
    """Headers of files under a GNU licence: the first paragraph alone, and with those that follow it."""
    license_name, headers = f"GNU {kind} Public License", []
    for subject in ("program", "library", "file", "software"):
        free = f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {license_name}"
        published = f"{free} as published by the Free Software Foundation,"
        later = [f"{published} either version {version}{of}, or (at your option) any later version." for of in (" of the License", "")]
        headers += [
            *later, f"{published} version {version} of the License.", f"{published} version {version}.",
            f"{free} version {version} as published by the Free Software Foundation.",
        ]
        if subject in ("program", "library"):
            warranty = f"""This {subject} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {license_name} for more details."""
            copy = f"You should have received a copy of the {license_name} along with this {subject}; if not,"
            sources = ["see <http://www.gnu.org/licenses/>.", *(f"write to the Free Software Foundation, Inc., {a}" for a in FSF_ADDRESSES)]
            headers += [f"{later[0]} {warranty}", *(f"{later[0]} {warranty} {copy} {source}" for source in sources)]
    return headers


SPDX_IDS = [
    ("MIT", "MIT"), ("ISC", "ISC"), ("0BSD", "0BSD"), ("BSD-2-Clause", "BSD-2-Clause"), ("BSD-3-Clause", "BSD-3-Clause"),
    ("Apache-2.0", "Apache-2.0"), ("MPL-1.1", "MPL-1.1"), ("MPL-2.0", "MPL-2.0"), ("CC0-1.0", "CC0-1.0"),
    *((name, name + suffix) for name, _, _ in GNU_LICENSES for suffix in ("", "-only", "-or-later")),
]

LICENSE_TEXTS = [
    ("MIT", MIT),
    ("MIT", f"MIT License\n\n{MIT}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", f"ISC License\n\n{ISC}"),
    ("0BSD", BSD_0),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_3),
    ("BSD-3-Clause", BSD_3_REGENTS),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *((name, f"SPDX-License-Identifier: {spdx}") for name, spdx in SPDX_IDS),
    *(("Apache-2.0", header) for header in apache_headers()),
    *(("MPL-2.0", MPL_2_HEADER + f" {url}") for url in ("http://mozilla.org/MPL/2.0/.", "http://www.mozilla.org/MPL/2.0/.")),
    *((name, header) for name, kind, version in GNU_LICENSES for header in gnu_headers(kind, version)),
    *((name, text) for name in FULL_TEXTS for text in sorted(full_texts(name))),
]
