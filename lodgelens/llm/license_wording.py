"""Wording by which works state their licence, by SPDX identifier.

``TEMPLATES`` has the licences' own texts and headers, and the short phrases
that name a licence ("released under the MIT License").
"""

from __future__ import annotations

# Names that follow "under the" or "or the".
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "AFL-3.0": ["Academic Free License version 3.0", "Academic Free License 3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache-2.0 License", "Apache Software License, Version 2.0", "Apache Software License 2.0"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause License", "Simplified BSD License",
                     "FreeBSD License", "Two-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause License", "New BSD License",
                     "Modified BSD License", "Revised BSD License", "Three-Clause BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0",
                 "Common Development and Distribution License 1.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"],
    "EUPL-1.2": ["European Union Public Licence v1.2", "EUPL, Version 1.2", "EUPL v1.2", "EUPL 1.2"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0",
                "MPL 2.0", "MPL-2.0"],
    "MS-PL": ["Microsoft Public License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
GNU = {
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GFDL": ("GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
    "GPL": ("GNU General Public License", ["1", "2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "LGPL-2": ("GNU Library General Public License", ["2"]),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Words that tell related licences apart, besides those with a digit.
TELLING = frozenset(
    "academic affero afl agpl apache artistic boost bsd cc cc0 cddl commons eclipse epl eupl european "
    "expat font freebsd gfdl gnu gpl isc lesser lgpl library libpng microsoft mit modified mozilla mpl nc nd new "
    "noncommercial noderivatives noderivs python revised sa sharealike simplified sil three two unlicense "
    "wtfpl zero zlib".split())

_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
          "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
          "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
          "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
          "DEALINGS IN THE SOFTWARE.")
_MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              'documentation files (the "Software"), to deal in the Software without restriction, including without '
              "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
              "the Software, and to permit persons to whom the Software is furnished to do so")
_MIT_TERMS = (", subject to the following conditions: The above copyright notice and this permission notice shall be "
              "included in all copies or substantial portions of the Software.")
_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                "that the following conditions are met:")
_BSD_TWO = (f"{_BSD_OPENING} Redistributions of source code must retain the above copyright notice, this list of conditions "
            "and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
            "list of conditions and the following disclaimer in the documentation and/or other materials provided with "
            "the distribution.")
_BSD_THREE = (f"{_BSD_TWO} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
              "or promote products derived from this software without specific prior written permission.")
_BSD_AS_IS = (' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
              "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
              "PARTICULAR PURPOSE ARE DISCLAIMED.")
_ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
              "granted")
_APACHE_OPENING = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License.")

TEXTS = {
    "0BSD": [f"{_ISC_GRANT}."],
    "Apache-2.0": [
        _APACHE_OPENING,
        f"{_APACHE_OPENING} You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."],
    "BSD-2-Clause": [_BSD_TWO, _BSD_TWO + _BSD_AS_IS],
    "BSD-3-Clause": [_BSD_OPENING, _BSD_THREE, _BSD_THREE + _BSD_AS_IS],
    "CC0-1.0": [
        "waived all copyright and related or neighboring rights to this work",
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and "
        "related or neighboring rights to this work.",
        "licensed under CC0 1.0", "under CC0 1.0", "under the CC0 1.0", "under CC0", "Creative Commons CC0 1.0",
        "under the Creative Commons Zero", "http://creativecommons.org/publicdomain/zero/1.0/"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "ISC": [f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies."],
    "MIT": [_MIT_GRANT, _MIT_GRANT + _MIT_TERMS, f"{_MIT_GRANT}{_MIT_TERMS} {_AS_IS}"],
    "MIT-0": [f"{_MIT_GRANT}. {_AS_IS}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "Unlicense": ["This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                  "binary, for any purpose, commercial or non-commercial, and by any means."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely, subject to the following restrictions:"],
}


def _phrases(name: str) -> list[str]:
    return [f"{before} {name}" for before in ("Licensed under the", "Released under the", "under the", "under", "or the", "and the",
                                              "under the terms of the")]


def _templates() -> dict[str, list[str]]:
    found = {name: list(texts) for name, texts in TEXTS.items()}
    add = lambda name, texts: found.setdefault(name, []).extend(texts)
    for licence, names in NAMES.items():
        for name in names:
            add(licence, _phrases(name))
    for short, (name, versions) in GNU.items():
        short = short.partition("-")[0]
        for v in versions:
            licence = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            writings = {v, v if "." in v else f"{v}.0"}
            for w in sorted(writings):
                for full in (name, name.replace("General Public License", "GPL"), short):
                    for version in (f"version {w}", f"v{w}", w):
                        add(licence, _phrases(f"{full} {version}"))
                add(licence, [*_phrases(f"{short}v{w}"), f"under version {w} of the {name}",
                              f"under the terms of version {w} of the {name}",
                              f"This work is licensed under the {name}, version {w}."])
            add(licence, [
                f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
                f"the Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
                f"is free software; you can redistribute it and/or modify it under the terms of the {name} version {v} as "
                "published by the Free Software Foundation.",
                f"is free software; you can redistribute it and/or modify it under the terms of the {name} as published by "
                f"the Free Software Foundation; version {v} of the License."])
    for short, name in CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            url = f"creativecommons.org/licenses/{short.lower()}/{v}/"
            for full in {name, name.replace("NoDerivatives", "NoDerivs")}:
                add(f"CC-{short}-{v}", [
                    f"under a Creative Commons {full} {v}", f"under the Creative Commons {full} {v}",
                    f"This work is licensed under a Creative Commons {full} {v} International License.",
                    f"This work is licensed under a Creative Commons {full} {v} International License. To view a copy of "
                    f"this license, visit http://{url}"])
            add(f"CC-{short}-{v}", [f"Licensed under CC {short} {v}.", f"under CC {short} {v}", f"under CC-{short}-{v}",
                                    f"under the CC {short} {v}", url])
    return found


TEMPLATES = _templates()
