"""Texts of common licences, as their stewards publish them, and the usual variants of each.

Short licences stand here, long ones as files in ``licenses``.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from importlib import resources

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

LICENSES = {
    "MIT": f"""MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

{_WARRANTY}
""",
    "ISC": f"""ISC License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

{_ISC_WARRANTY}
""",
    "0BSD": f"""BSD Zero Clause License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.

{_ISC_WARRANTY}
""",
    "BSD-2-Clause": f"""BSD 2-Clause License

Copyright (c) <year>, <copyright holders>

{_BSD_TERMS}
{_BSD_WARRANTY}
""",
    "BSD-3-Clause": f"""BSD 3-Clause License

Copyright (c) <year>, <copyright holders>

{_BSD_TERMS}
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

{_BSD_WARRANTY}
""",
    "Zlib": """zlib License

Copyright (c) <year> <copyright holders>

This software is provided 'as-is', without any express or implied warranty. In
no event will the authors be held liable for any damages arising from the use
of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it freely,
subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim
   that you wrote the original software. If you use this software in a product,
   an acknowledgment in the product documentation would be appreciated but is
   not required.

2. Altered source versions must be plainly marked as such, and must not be
   misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.
""",
}

TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD License",
                     "Simplified BSD License", "The Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD License",
                     "New BSD License", "The New BSD License", "Modified BSD License"],
    "Zlib": ["zlib License", "The zlib License", "zlib/libpng License", "The zlib/libpng License"],
}

# Who disclaims the warranty, who is not liable, and whose name clause 3 protects.
_BSD_PARTIES = [("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER", "copyright holder"),
                ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDERS", "copyright holder"),
                ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER", "<organization>"),
                ("REGENTS", "REGENTS", "University"), ("AUTHOR", "AUTHOR", "author")]

_LIST_MARK = re.compile(r"^([ \t]*)\(?(?:\d+(?:\.\d+)*|[a-z]|[ivx]+)[.)](?=\s)", re.M)
_APPENDIX = re.compile(r"^[ \t]*(?:APPENDIX|Appendix:|ADDENDUM|EXHIBIT A|Exhibit A -|How to Apply These).*",
                       re.M | re.S)
_END_LINE = re.compile(r"^[ \t]*END OF TERMS AND CONDITIONS.*", re.M | re.S)
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA")
_WRITE_TO = re.compile(r"write to the Free\s+Software\s+Foundation,\s+Inc\.,\s+" + _ADDRESS.pattern)
_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
              "675 Mass Ave, Cambridge, MA 02139, USA"]


def _short_variants(name: str, text: str) -> Iterator[str]:
    """With any usual title or none, list marks as digits, letters or bullets, and other parties."""
    body = text.split("\n", 1)[1]
    bodies = {body}
    if name.startswith("BSD"):
        bodies = {body.replace("COPYRIGHT HOLDERS AND", f"{by} AND").replace("COPYRIGHT HOLDER OR", f"{liable} OR")
                  .replace("name of the copyright holder", f"name of the {named}")
                  for by, liable, named in _BSD_PARTIES}
    letters = {f"{i}.": f"{letter}." for i, letter in enumerate("abc", 1)}
    for body, title, rights in itertools.product(bodies, ["", *TITLES[name]], ["", "All rights reserved.\n"]):
        whole = f"{title}\n{rights}{body}"
        yield whole
        yield _LIST_MARK.sub(r"\1", whole)
        yield _LIST_MARK.sub(lambda m: letters[m[0].strip()], whole)


def _long_variants(text: str) -> Iterator[str]:
    """With and without title, appendix, end line and list marks, and with each address of the steward."""
    texts = {text}
    if _ADDRESS.search(text):
        texts |= {_ADDRESS.sub(address, text) for address in _ADDRESSES}
        texts.add(_ADDRESS.sub("", _WRITE_TO.sub("see <https://www.gnu.org/licenses/>", text)))
    for text in texts:
        for end in {text, _APPENDIX.sub("", text), _END_LINE.sub("", text)}:
            for whole in (end, re.split(r"\n\s*\n", end.strip(), maxsplit=1)[1]):
                yield whole
                yield _LIST_MARK.sub(r"\1", whole)


def license_variants() -> list[tuple[str, str]]:
    """(name, text) of every licence in all its usual variants."""
    found = {(name, text) for name, short in LICENSES.items() for text in _short_variants(name, short)}
    for file in (resources.files("reviewlab.llm") / "licenses").iterdir():
        if file.name.endswith(".txt"):
            found |= {(file.name[:-4], text) for text in _long_variants(file.read_text("utf-8"))}
    return sorted(found)
