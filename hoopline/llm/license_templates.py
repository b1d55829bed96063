"""Standard notices for common licences, and the text of the short ones, by SPDX identifier."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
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

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITIONS_AND_DISCLAIMER = """The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software. The Software is provided "as is", without warranty of any
kind, express or implied, including but not limited to the warranties of merchantability, fitness
for a particular purpose and noninfringement. In no event shall the authors or copyright holders be
liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the Software or the use or other dealings in
the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_NOTICE_PREFIXES = ("Licensed", "Released", "Distributed", "This work is licensed")


def _build_notices(*titles: str) -> tuple[str, ...]:
    return tuple(
        f"{prefix} under {title}." for title in titles for prefix in _NOTICE_PREFIXES
    )


def _build_gnu_templates(title: str, version: str) -> tuple[str, ...]:
    header = f"""This program is free software: you can redistribute it and/or modify it under the
    terms of the {title} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version."""
    return (header, *_build_notices(f"the {title}, version {version}"))


def _build_creative_commons_templates(abbreviation: str, terms: str) -> tuple[str, ...]:
    return _build_notices(
        f"CC {abbreviation} 4.0",
        f"a Creative Commons {terms} 4.0 International License",
    )


_LICENSE_TEXTS = {
    "AGPL-3.0": _build_gnu_templates("GNU Affero General Public License", "3"),
    "Apache-2.0": (_APACHE_HEADER, *_build_notices("the Apache License, Version 2.0")),
    "BSD-2-Clause": (
        f"{_BSD_TERMS} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 2-Clause License"),
    ),
    "BSD-3-Clause": (
        f"{_BSD_TERMS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
        _BSD_NO_ENDORSEMENT,
        *_build_notices("the BSD 3-Clause License"),
    ),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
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
    "CC0-1.0": _build_notices("CC0 1.0 Universal"),
    "GPL-2.0": _build_gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_templates("GNU General Public License", "3"),
    "ISC": (_ISC_GRANT, *_build_notices("the ISC License")),
    "LGPL-2.1": _build_gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_templates("GNU Lesser General Public License", "3"),
    "MIT": (
        f"{_MIT_GRANT} {_MIT_CONDITIONS_AND_DISCLAIMER}",
        _MIT_GRANT,
        *_build_notices("the MIT License"),
    ),
    "MPL-2.0": (
        _MOZILLA_HEADER,
        *_build_notices("the Mozilla Public License, version 2.0"),
    ),
    "Unlicense": (_UNLICENSE,),
}

TEMPLATES = {
    **{
        name: (*texts, f"SPDX-License-Identifier: {name}")
        for name, texts in _LICENSE_TEXTS.items()
    },
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
}
