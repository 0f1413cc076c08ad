"""Names and standard notices of common public licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a license.

    A notice matches a text block that contains enough of its words, in any order, and every word in
    ``needs``. A ``phrase`` matches only when its words appear consecutively, and match offsets are
    reported for ``base`` phrases. ``unless`` lists words that indicate a different license. They reject
    a match if they appear anywhere in the block for a notice, or immediately after a phrase.
    """

    label: str
    wording: str
    phrase: bool = False
    base: bool = False
    needs: str = ""
    unless: str = ""


_BASE_NAMES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}
_OTHER_NAMES = {
    "agpl": "GNU Affero General Public License",
    "all-rights-reserved": "All rights reserved",
    "bsd": "BSD License",
    "cc0": "CC0 1.0",
    "epl": "Eclipse Public License",
    "gfdl": "GNU Free Documentation License",
    "isc": "ISC License",
    "lgpl": "GNU Lesser General Public License",
    "mpl": "Mozilla Public License",
}

# Creative Commons attribution licenses and the spelling variants of their modifiers.
_CREATIVE_COMMONS_TERMS = {
    "cc-by": [""],
    "cc-by-sa": ["ShareAlike", "Share Alike"],
    "cc-by-nd": ["NoDerivatives", "NoDerivs", "No Derivative Works"],
    "cc-by-nc": ["NonCommercial"],
    "cc-by-nc-sa": ["NonCommercial-ShareAlike", "NonCommercial-Share Alike"],
    "cc-by-nc-nd": [
        "NonCommercial-NoDerivatives",
        "NonCommercial-NoDerivs",
        "NonCommercial-No Derivative",
    ],
}
_CC_MODIFIER_WORDS = (
    "NonCommercial ShareAlike NoDerivatives NoDerivs Non Share No NC SA ND"
)

# Standard license headers, as recommended by the licenses themselves.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
    the {name} as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
    ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
    See the {name} for more details."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
    software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
    CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
    permissions and limitations under the License."""
_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
    copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Short licenses are included in full in a work. Each section is its own template, as it is often quoted alone.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions:"""
_MIT_CONDITION = """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
    OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""
_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free
    to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

TEMPLATES = (
    *(
        Template(label, name, phrase=True, base=True)
        for label, name in _BASE_NAMES.items()
    ),
    *(Template(label, name, phrase=True) for label, name in _OTHER_NAMES.items()),
    *(
        Template(label, label, phrase=True, unless=_CC_MODIFIER_WORDS)
        for label in _CREATIVE_COMMONS_TERMS
    ),
    *(
        Template(
            label,
            f"Creative Commons Attribution {terms}",
            phrase=True,
            unless=_CC_MODIFIER_WORDS,
        )
        for label, variants in _CREATIVE_COMMONS_TERMS.items()
        for terms in variants
    ),
    Template(
        "gpl", _GNU_NOTICE.format(name=_BASE_NAMES["gpl"]), unless="Affero Lesser"
    ),
    Template("agpl", _GNU_NOTICE.format(name=_OTHER_NAMES["agpl"]), needs="Affero"),
    Template("lgpl", _GNU_NOTICE.format(name=_OTHER_NAMES["lgpl"]), needs="Lesser"),
    Template("apache", _APACHE_NOTICE, needs="Apache"),
    Template("mpl", _MOZILLA_NOTICE),
    Template("mit", _MIT_GRANT),
    Template("mit", _MIT_CONDITION, needs="substantial portions"),
    Template("mit", _MIT_DISCLAIMER, needs="holders"),
    Template("bsd", _BSD_GRANT),
    Template("isc", _ISC_GRANT),
    Template("unlicense", _UNLICENSE_GRANT),
)
