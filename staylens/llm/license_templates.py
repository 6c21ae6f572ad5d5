"""Wording of common licences and of the notices that name them, by SPDX identifier.

Short licences are here whole. Long ones are known by their heading and by the notices that
files carry.
"""

_WARRANTY = (
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
    "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy "
    "of the {name} along with this {work}"
)


def _gnu(name: str, version: str, heading: str, work: str = "program") -> list[str]:
    """Notices of a GNU licence. All have the same parts, so that only name and version
    decide between them."""
    free = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}"
    later = (f"{free} as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
             "any later version.")
    return [
        f"This work is licensed under the {name}, version {version}.",
        f"{free} version {version} as published by the Free Software Foundation.",
        later,
        f"{later} {_WARRANTY.format(name=name, work=work)}",
        f"{name} Version {version}, {heading} Free Software Foundation, Inc.",
    ]


_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                "following conditions are met:")
_BSD_NOTICES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF "
    "USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)

NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        _MIT_GRANT,
        _MIT_GRANT + " The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING "
        "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE "
        "SOFTWARE.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS "
        "IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
        "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "BSD-2-Clause": [" ".join([_BSD_OPENING, _BSD_NOTICES, _BSD_DISCLAIMER])],
    "BSD-3-Clause": [" ".join([_BSD_OPENING, _BSD_NOTICES, _BSD_NAMES, _BSD_DISCLAIMER])],
    "BSD-2-Clause OR BSD-3-Clause": [_BSD_OPENING],  # all that both have in common
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "GPL-1.0": _gnu("GNU General Public License", "1", "February 1989 Copyright (C) 1989"),
    "GPL-2.0": _gnu("GNU General Public License", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-3.0": _gnu("GNU General Public License", "3", "29 June 2007 Copyright (C) 2007"),
    "LGPL-2.0": _gnu("GNU Library General Public License", "2", "June 1991 Copyright (C) 1991", "library"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "February 1999 Copyright (C) 1991, 1999", "library"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "29 June 2007 Copyright (C) 2007", "library"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", "19 November 2007 Copyright (C) 2007"),
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}
