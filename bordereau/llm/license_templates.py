"""Templates for common licenses: full texts, grant clauses, notices and name variants."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources
from importlib.resources.abc import Traversable


@dataclass(frozen=True)
class Template:
    """A reference text that identifies `license`.

    License texts need no `key_words`: they match on coverage, and similar licenses score lower in the alignment. Names
    have variants that no list covers, such as other versions, so they match only if all `key_words` are aligned.
    """

    license: str
    key_words: str
    text: str


_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution. {}
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_BSD_LIABILITY = """
    IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
    LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General
    Public License as published by the Free Software Foundation, either version {} of the License, or (at your
    option) any later version.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so"""
_MIT_CONDITION = """, subject to the following
    conditions: The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
"""
_MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
    {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
    ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
    ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
    DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
    USE OR PERFORMANCE OF THIS SOFTWARE.
"""
_UNLICENSE_GRANT = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
    for any purpose, commercial or non-commercial, and by any means.
"""
_UNLICENSE_DEDICATION = """
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
    copyright interest in the software to the public domain. We make this dedication for the benefit of the public
    at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
    relinquishment in perpetuity of all present and future rights to this software under copyright law.
"""
_ZLIB = """
    This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
    liable for any damages arising from the use of this software. Permission is granted to anyone to use this
    software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject
    to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that
    you wrote the original software. If you use this software in a product, an acknowledgment in the product
    documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as
    such, and must not be misrepresented as being the original software. 3. This notice may not be removed or altered
    from any source distribution.
"""
_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
    not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Short licenses and excerpts that are quoted on their own. Long licenses are stored in `license_texts`.
_TEXTS = (
    ("MIT", _MIT_GRANT + _MIT_CONDITION),
    (
        "MIT",
        _MIT_GRANT
        + _MIT_CONDITION
        + _MIT_DISCLAIMER.format("AUTHORS OR COPYRIGHT HOLDERS"),
    ),
    (
        "MIT-0",
        _MIT_GRANT + "." + _MIT_DISCLAIMER.format("AUTHORS OR COPYRIGHT HOLDERS"),
    ),
    ("ISC", _ISC_GRANT + _ISC_CONDITION),
    ("ISC", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    ("0BSD", _ISC_GRANT + "." + _ISC_DISCLAIMER),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-2-Clause", _BSD.format("") + _BSD_LIABILITY),
    ("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE)),
    ("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE) + _BSD_LIABILITY),
    ("Unlicense", _UNLICENSE_GRANT),
    (
        "Unlicense",
        _UNLICENSE_GRANT + _UNLICENSE_DEDICATION + _MIT_DISCLAIMER.format("AUTHORS"),
    ),
    ("Zlib", _ZLIB),
    ("Apache-2.0", _APACHE_NOTICE),
    ("MPL-2.0", _MOZILLA_NOTICE),
)
# Unambiguous license names.
_NAMES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-3-Clause", "3-Clause BSD License"),
    ("GFDL-1.2", "GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3"),
    ("CC0-1.0", "CC0 1.0 Universal"),
)
# Phrases in which any SPDX identifier unambiguously refers to its license.
_STATEMENTS = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    "{} License",
    "under the {} License",
    "licensed under {}",
    "released under {}",
)

# GNU licenses as (SPDX identifier, variant, version).
_GNU = (
    ("GPL-1.0", "", "1"),
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library", "2"),
    ("LGPL-2.0", "Lesser", "2"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
# Creative Commons abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def read_templates(directory: Traversable) -> list[Template]:
    """Load a template from each `<identifier>.txt` file in a directory, such as the SPDX license list texts."""
    files = sorted(
        (file for file in directory.iterdir() if file.name.endswith(".txt")),
        key=lambda file: file.name,
    )
    return [
        Template(file.name.removesuffix(".txt"), "", file.read_text("utf-8"))
        for file in files
    ]


def standard_templates() -> list[Template]:
    """Return text and name templates for over thirty SPDX licenses, plus an "All rights reserved" template."""
    text_templates = read_templates(resources.files(__package__) / "license_texts")
    text_templates += [Template(spdx_id, "", text) for spdx_id, text in _TEXTS]
    text_templates += [
        Template(spdx_id, "", _GNU_NOTICE.format(variant, version))
        for spdx_id, variant, version in _GNU
    ]
    names = [*_NAMES, *_generate_family_names()]
    spdx_ids = sorted(
        {template.license for template in text_templates}
        | {spdx_id for spdx_id, _ in names}
    )
    names += [
        (spdx_id, statement.format(spdx_id))
        for spdx_id in spdx_ids
        for statement in _STATEMENTS
    ]
    names.append(("All-Rights-Reserved", "All rights reserved"))
    return text_templates + [
        Template(license_id, name, name) for license_id, name in dict.fromkeys(names)
    ]


def _generate_family_names() -> Iterator[tuple[str, str]]:
    for spdx_id, variant, version in _GNU:
        yield from (
            (spdx_id, spdx_id),
            (spdx_id, f"GNU {variant} General Public License, version {version}"),
        )
    for abbreviation, name in _CREATIVE_COMMONS.items():
        spellings = [
            name,
            name.replace("Derivatives", "Derivs"),
            re.sub("(?<=[a-z])(?=[A-Z])", " ", name),
        ]
        for version in ("3.0", "4.0"):
            for alias in (
                f"CC {abbreviation}",
                *(f"Creative Commons {spelling}" for spelling in spellings),
            ):
                yield f"CC-{abbreviation}-{version}", f"{alias} {version}"
