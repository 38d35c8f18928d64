"""Texts of common licences and licence notices, as their publishers word them.

``<year>`` and ``<holder>`` lines are copyright lines, which comparison leaves out.  Longer
texts are in the folder ``licenses``, a file per licence.  Copies differ in their headings, in
whether they hold the advice on how to apply the licence, and in the publisher's address, so
each text is listed in all of these forms.
"""

import pkgutil

MIT = """MIT License

Copyright (c) <year> <holder>

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """ISC License

Copyright (c) <year> <holder>

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_2 = """BSD 2-Clause License

Copyright (c) <year>, <holder>

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_3 = BSD_2.replace("2-Clause", "3-Clause").replace("THIS SOFTWARE IS PROVIDED BY", """\
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY""")

UNLICENSE_NOTICE = "This is free and unencumbered software released into the public domain."

_ADDRESS = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_OLD_ADDRESSES = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
                  "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
                  "675 Mass Ave, Cambridge, MA 02139, USA"]

# Licence id, how the text goes on after its heading, how the advice after the terms begins
# (if there is any), and headings in use besides the publisher's own.
_LONG = [
    ("Apache-2.0", "TERMS AND CONDITIONS FOR USE", "APPENDIX:",
     ["Apache License", "Apache License 2.0", "Apache License, Version 2.0",
      "Apache License Version 2.0, January 2004"]),
    ("GPL-2.0", "Copyright (C)", "How to Apply",
     ["GNU General Public License", "GNU General Public License, version 2",
      "The GNU General Public License (GPL) Version 2, June 1991"]),
    ("GPL-3.0", "Copyright (C)", "How to Apply",
     ["GNU General Public License", "GNU General Public License, version 3"]),
    ("LGPL-2.1", "Copyright (C)", "How to Apply",
     ["GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1"]),
    ("LGPL-3.0", "Copyright (C)", None,
     ["GNU Lesser General Public License", "GNU Lesser General Public License, version 3"]),
    ("MPL-2.0", "1. Definitions", None, ["Mozilla Public License", "Mozilla Public License 2.0"]),
    ("CC0-1.0", "CREATIVE COMMONS CORPORATION", None, ["CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"]),
    ("CC0-1.0", "Statement of Purpose", None, ["CC0 1.0 Universal", "Creative Commons Legal Code CC0 1.0 Universal"]),
]
_SHORT = [
    ("MIT", MIT, ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "Expat License"]),
    ("ISC", ISC, ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"]),
    ("BSD-2-Clause", BSD_2, ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License",
                             'BSD 2-Clause "Simplified" License', "BSD License"]),
    ("BSD-3-Clause", BSD_3, ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License",
                             "Modified BSD License", 'BSD 3-Clause "New" or "Revised" License', "BSD License"]),
]


def _forms() -> list[tuple[str, str]]:
    """Every listed licence in full, under each of its headings and without one."""
    found = []
    for name, text, headings in _SHORT:
        body = text.split("\n", 1)[1]
        unnumbered = body.replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* ")
        found += [(name, f"{h}\n{b}") for h in ["", *headings] for b in dict.fromkeys([body, unnumbered])]
    for name, start, advice, headings in _LONG:
        text = pkgutil.get_data(__package__, f"licenses/{name}.txt").decode().replace("MA  02110-1301  USA",
                                                                                     "MA 02110-1301 USA")
        heading, body = text[:text.index(start)], text[text.index(start):]
        bodies = [body]
        if advice:
            terms = body[:body.index(advice)]
            bodies += [terms, terms.replace("END OF TERMS AND CONDITIONS", "")]
        forms = [h + "\n" + b for h in ["", heading, *headings] for b in bodies]
        forms += [f.replace(_ADDRESS, old) for f in forms for old in _OLD_ADDRESSES]
        forms += [f.replace("https:", "http:") for f in forms] + [f.replace("http:", "https:") for f in forms]
        found += [(name, f) for f in dict.fromkeys(forms)]
    return found


# Licence id and text; several texts may stand for one licence.
KNOWN = [
    *_forms(),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("Unlicense", UNLICENSE_NOTICE),
]
