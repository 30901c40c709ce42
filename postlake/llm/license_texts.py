"""Standard texts by which licences are recognised, as (SPDX identifier, text).

Short licences stand here in full. Long ones are known by the header that they prescribe for source
files and by their title and opening, which every full copy begins with.
"""

from __future__ import annotations

_AS_IS = """INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, """ + _AS_IS
_ENDORSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission. """
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
    published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
_GNU_TITLE = """GNU {} Version {} Copyright (C) {} Free Software Foundation, Inc. {} Everyone is permitted to copy and
    distribute verbatim copies of this license document, but changing it is not allowed."""
_FSF, _STREET = "<https://fsf.org/>", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_CC_OPENING = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
    conditions of this Creative Commons {} 4.0 International Public License ("Public License")."""

TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software. THE
        SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
        OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
        OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
        OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE."""),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format(_ENDORSE)),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
        REPRODUCTION, AND DISTRIBUTION"""),
    ("GPL-2.0", _GNU_HEADER.format("General Public License", 2)),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License version 2 as published by the Free Software Foundation."""),
    ("GPL-2.0", _GNU_TITLE.format("GENERAL PUBLIC LICENSE", "2, June 1991", "1989, 1991", _STREET)),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", 3)),
    ("GPL-3.0", _GNU_TITLE.format("GENERAL PUBLIC LICENSE", "3, 29 June 2007", 2007, _FSF)),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", 3)),
    ("LGPL-3.0", _GNU_TITLE.format("LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007", 2007, _FSF)),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public License", 3)),
    ("AGPL-3.0", _GNU_TITLE.format("AFFERO GENERAL PUBLIC LICENSE", "3, 19 November 2007", 2007, _FSF)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity
        that creates, contributes to the creation of, or owns Covered Software."""),
    ("CC-BY-4.0", _CC_OPENING.format("Attribution")),
    ("CC-BY-SA-4.0", _CC_OPENING.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _CC_OPENING.format("Attribution-NonCommercial")),
    ("CC0-1.0", """Creative Commons Legal Code CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT
        PROVIDE LEGAL SERVICES."""),
]
