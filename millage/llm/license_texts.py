"""Standard texts and notices of common licenses, keyed by SPDX identifier."""

import re
from importlib.resources import files
from typing import NamedTuple

RIGHTS_RESERVED = "LicenseRef-Proprietary"


class Template(NamedTuple):
    """A license text to match against. Each ``kind`` is weighted separately so full texts don't dominate notices."""

    license: str
    text: str
    kind: str = "notice"


# Maps SPDX identifier components to the words used in the full license name.
ABBREVIATION_EXPANSIONS = {
    "agpl": "affero",
    "cc": "creative",
    "gpl": "gnu",
    "lgpl": "lesser",
    "mpl": "mozilla",
    "nc": "noncommercial",
    "nd": "noderivatives",
    "sa": "sharealike",
}

# Phrases that mark the end of a permissive license.
CLOSING_PHRASES = (
    "DEALINGS IN THE SOFTWARE.",
    "PERFORMANCE OF THIS SOFTWARE.",
    "POSSIBILITY OF SUCH DAMAGE.",
    "limitations under the License.",
    "warranty or additional liability.",
)

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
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
_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You
should have received a copy of the GNU {name} along with this program.
"""
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

STANDARD_TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    **{
        key: _GNU_NOTICE.format(name=name, version=version)
        for key, (name, version) in _GNU_LICENSES.items()
    },
}

# Include older versions so they are not misclassified as their successors.
_STORED_LICENSES = "Apache-2.0 CC0-1.0 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0".split()
_STORED_TEXTS = {
    key: files("millage.llm").joinpath("full_licenses", f"{key}.txt").read_text("utf-8")
    for key in _STORED_LICENSES
}

# These substitutions derive the AGPL text from the GPL. The result is for matching only and is not a legal copy.
_AFFERO_PASSAGES = {
    r"software and other kinds of works\.": """
software and other kinds of works, specifically designed to ensure cooperation with the community in the case of
network server software.
""",
    r"To protect your rights, we need.*?(?=The precise terms)": """
Developers that use our General Public Licenses protect your rights with two steps: (1) assert copyright on the
software, and (2) offer you this License which gives you legal permission to copy, distribute and/or modify the
software. A secondary benefit of defending all users' freedom is that improvements made in alternate versions of the
program, if they receive widespread use, become available for other developers to incorporate. Many developers of free
software are heartened and encouraged by the resulting cooperation. However, in the case of software used on network
servers, this result may fail to come about. The GNU General Public License permits making a modified version and
letting the public access it on a server without ever releasing its source code to the public. The GNU Affero General
Public License is designed specifically to ensure that, in such cases, the modified source code becomes available to
the community. It requires the operator of a network server to provide the source code of the modified version running
there to the users of that server. Therefore, public use of a modified version, on a publicly accessible server, gives
the public access to the source code of the modified version. An older license, called the Affero General Public
License and published by Affero, was designed to accomplish similar goals. This is a different license, not a version
of the Affero GPL, but Affero has released a new version of the Affero GPL which permits relicensing under this
license.
""",
    r"13\. Use with the GNU.*?(?=14\. Revised)": """
13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this
License, if you modify the Program, your modified version must prominently offer all users interacting with it
remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no
charge, through some standard or customary means of facilitating copying of software. This Corresponding Source shall
include the Corresponding Source for any work covered by version 3 of the GNU General Public License that is
incorporated pursuant to the following paragraph. Notwithstanding any other provision of this License, you have
permission to link or combine any covered work with a work licensed under version 3 of the GNU General Public License
into a single combined work, and to convey the resulting work. The terms of this License will continue to apply to the
part which is the covered work, but the work with which it is combined will remain governed by version 3 of the GNU
General Public License.
""",
    r"If the program does terminal interaction.*?(?=You should also get)": """
If your software can interact with users remotely through a computer network, you should also make sure that it
provides a way for users to get its source. For example, if your program is a web application, its interface could
display a "Source" link that leads users to an archive of the code. There are many ways you could offer source, and
different solutions will be better for different programs; see section 13 for the specific requirements.
""",
}


def _build_affero_text() -> str:
    text = re.sub(
        r"(?i)GNU(?=\s+General\s+Public)", "GNU Affero", _STORED_TEXTS["GPL-3.0"]
    )
    for pattern, replacement in _AFFERO_PASSAGES.items():
        text = re.sub(pattern, replacement, text, count=1, flags=re.DOTALL)
    return text.replace("GNU GPL", "GNU AGPL")


# Full texts as they appear in license files. For short licenses, the notice is the full text.
FULL_TEXTS = {**STANDARD_TEXTS, **_STORED_TEXTS, "AGPL-3.0": _build_affero_text()}

_ONE_LINE_NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This library is released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    (RIGHTS_RESERVED, "Copyright. All rights reserved."),
    *(
        (key, f"This work is licensed under the GNU {name}, version {n}.")
        for key, (name, n) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.")
        for code in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{code}-4.0",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *((key, f"SPDX-License-Identifier: {key}") for key in STANDARD_TEXTS),
)

# MPL-1.1 prescribes its notice in an exhibit. LGPL-2.0 uses the Lesser GPL's former name.
_OLDER_NOTICES = {
    "MPL-1.1": re.search(
        r"(?s)The contents of this file.*?under the License\.", _STORED_TEXTS["MPL-1.1"]
    )[0],
    "LGPL-2.0": _GNU_NOTICE.format(name="Library General Public License", version="2"),
}

TEMPLATES = (
    *(
        Template(*notice)
        for notice in (
            *STANDARD_TEXTS.items(),
            *_OLDER_NOTICES.items(),
            *_ONE_LINE_NOTICES,
        )
    ),
    *(
        Template(key, text, "full")
        for key, text in FULL_TEXTS.items()
        if text != STANDARD_TEXTS.get(key)
    ),
    # LGPL-3.0 only adds permissions to the GPL, so the two often share a file.
    Template("LGPL-3.0", FULL_TEXTS["LGPL-3.0"] + FULL_TEXTS["GPL-3.0"], "full"),
)
