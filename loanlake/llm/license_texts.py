"""Text templates for common licences and licence notices, keyed by SPDX identifier."""

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """The software is provided "as is", without warranty of any kind, express or
implied, including but not limited to the warranties of merchantability, fitness for a particular
purpose and noninfringement. In no event shall the authors or copyright holders be liable for any
claim, damages or other liability, whether in an action of contract, tort or otherwise, arising
from, out of or in connection with the software or the use or other dealings in the software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the {name} for more details. You should have received a copy of the {name} along with this
program."""


def _build_notices(*names: str) -> tuple[str, ...]:
    prefixes = ("", "Licensed under", "Released under", "This work is licensed under")
    return tuple(f"{prefix} {name}" for name in names for prefix in prefixes)


def _build_gnu_templates(variant: str, version: str) -> tuple[str, ...]:
    name = f"GNU {variant} Public License"
    grant = _GNU.format(name=name, version=version)
    header = f"{grant} {_GNU_DISCLAIMER.format(name=name)}"
    return grant, header, *_build_notices(f"the {name}, version {version}")


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return _build_notices(
        f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License"
    )


_LICENSE_VARIANTS = {
    "AGPL-3.0": _build_gnu_templates("Affero General", "3"),
    "Apache-2.0": (
        _APACHE,
        f"{_APACHE} {_APACHE_DISCLAIMER}",
        *_build_notices("the Apache License, Version 2.0"),
    ),
    "BSD-2-Clause": (
        _BSD,
        f"{_BSD} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 2-Clause License"),
    ),
    "BSD-3-Clause": (
        f"{_BSD} {_BSD_THIRD_CLAUSE}",
        f"{_BSD} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 3-Clause License"),
    ),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC0-1.0": _build_notices(
        "CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"
    ),
    "GPL-2.0": _build_gnu_templates("General", "2"),
    "GPL-3.0": _build_gnu_templates("General", "3"),
    "ISC": (_ISC, *_build_notices("the ISC License")),
    "LGPL-2.1": _build_gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_templates("Lesser General", "3"),
    "MIT": (_MIT, f"{_MIT} {_MIT_DISCLAIMER}", *_build_notices("the MIT License")),
    "MPL-2.0": (_MPL, *_build_notices("the Mozilla Public License, Version 2.0")),
    "Unlicense": (_UNLICENSE, *_build_notices("the Unlicense")),
}

TEMPLATES = {
    **{
        name: (*texts, f"SPDX-License-Identifier: {name}")
        for name, texts in _LICENSE_VARIANTS.items()
    },
    RIGHTS_RESERVED: ("All rights reserved.", "Copyright (c). All rights reserved."),
}

# Prefilter for passages to compare with the templates. Every template matches this pattern.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|permission|redistribution|public domain"
    r"|cc[ -]?(?:by|0)\b"
)
