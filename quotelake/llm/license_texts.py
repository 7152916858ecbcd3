"""Wordings by which common licenses are recognised, named by SPDX identifier.

Words in square brackets tell a license from its relatives, such as a version
or a clause: without them a wording does not count.
"""

from __future__ import annotations

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"""
_BSD_CLAUSES = """
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD = """
Neither the name of the copyright holder nor the names of its contributors may be used to [endorse] or [promote] products derived from this software without specific prior written permission."""
_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MIT_START = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and [associated] documentation files"

FULL_TEXTS = [
    ("MIT", _MIT_START + """ (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", _BSD_START + _BSD_CLAUSES + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_CLAUSES + _BSD_THIRD + _BSD_END),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"""),
]

# First sentences, for texts that quote no more.  The BSD variants share theirs.
SENTENCES = [
    ("MIT", _MIT_START),
    ("BSD", _BSD_START),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and [accompanying] documentation covered by this license"),
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2.0]"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. [2.0]"),
    ("CC0-1.0", "[CC0] [1.0] Universal"),
    ("reserved", "All rights reserved"),  # no license at all
]

# Words for "under the ... License".
SHORT_NAMES = {"MIT": "MIT", "ISC": "ISC", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause", "Zlib": "zlib", "BSL-1.0": "Boost Software"}

# SPDX identifier, kind of public license, version.
GNU = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "[Library] General", "2"),
    ("LGPL-2.1", "[Lesser] General", "2.1"),
    ("LGPL-3.0", "[Lesser] General", "3"),
    ("AGPL-3.0", "[Affero] General", "3"),
]

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def common_notices() -> list[tuple[str, str]]:
    """Pairs of SPDX identifier and wording."""
    notices = FULL_TEXTS + SENTENCES
    for license, name in SHORT_NAMES.items():
        notices += [(license, f"{verb} under the [{name}] License") for verb in ("Released", "Licensed", "Distributed")]
    for license, kind, version in GNU:
        notices += [
            (license, f"This work is licensed under the GNU {kind} Public License, version [{version}]"),
            (license, f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version [{version}] of the License"),
            (license, f"GNU {kind} Public License [v{version}]"),
        ]
    for code, name in CREATIVE_COMMONS.items():
        for version, scope in CREATIVE_COMMONS_VERSIONS.items():
            notices += [
                (f"CC-{code}-{version}", f"This work is licensed under a Creative Commons [{name}] [{version}] {scope} License"),
                (f"CC-{code}-{version}", f"Licensed under CC [{code}] [{version}]"),
            ]
    return notices
