"""Texts of known licences, and the short notices that name one, by SPDX identifier.

Long texts lie in the folder ``licenses``, one file for each identifier.
"""

from __future__ import annotations

import re
from pathlib import Path

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

ZERO_BSD_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_3_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""


def _notices(*names: str) -> list[str]:
    """The usual one-line notices for a licence of these names."""
    forms = ("Released under the {}.", "Licensed under the {}.", "Licensed under {}.", "Distributed under the {}.",
             "This work is licensed under the {}.", "This work is licensed under {}.")
    return [form.format(name) for name in names for form in forms]


# Where the Free Software Foundation has been, as its older licences say; the latest copies leave it out.
FSF_ADDRESS = r"51 Franklin Street, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA\.?"
FSF_ADDRESSES = ("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
                 "675 Mass Ave, Cambridge, MA 02139, USA", "")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def full_text(license_id: str) -> str:
    return (Path(__file__).parent / "licenses" / f"{license_id}.txt").read_text("utf-8")


def _editions(license_id: str) -> list[str]:
    """The full text as it is usually copied: with or without its appendix, older addresses, one line a paragraph."""
    text = full_text(license_id)
    texts = {text, *(re.sub(FSF_ADDRESS, address, text) for address in FSF_ADDRESSES)}
    texts |= {t[:t.index(END_OF_TERMS)] + end for t in texts if END_OF_TERMS in t for end in ("", END_OF_TERMS)}
    texts |= {t.replace("https://", "http://") for t in texts} | {t.replace("http://", "https://") for t in texts}
    texts |= {re.sub(r"(?<=\S)[ \t]*\n[ \t]*(?=\S)", " ", t) for t in texts}
    return sorted(texts)


def _headed(text: str, *headings: str) -> list[str]:
    """The text alone and under each of its usual headings."""
    return [text, *(f"{heading}\n\n{text}" for heading in headings)]


LICENSES: dict[str, list[str]] = {
    "MIT": [*_headed(MIT, "MIT License", "The MIT License", "The MIT License (MIT)"), *_notices("MIT License")],
    "ISC": [*_headed(f"{ISC_GRANT}\n\n{AS_IS}", "ISC License", "The ISC License"), *_notices("ISC License")],
    "0BSD": _headed(f"{ZERO_BSD_GRANT}\n\n{AS_IS}", "BSD Zero Clause License", "Zero-Clause BSD", "0BSD License"),
    "BSD-2-Clause": [*_headed(f"{BSD_2}\n\n{BSD_DISCLAIMER}", "BSD 2-Clause License", "The 2-Clause BSD License",
                              'BSD 2-Clause "Simplified" License'), *_notices("BSD 2-Clause License")],
    "BSD-3-Clause": [*_headed(f"{BSD_2}\n\n{BSD_3_CLAUSE}\n\n{BSD_DISCLAIMER}", "BSD 3-Clause License", "The 3-Clause BSD License",
                              'BSD 3-Clause "New" or "Revised" License'), *_notices("BSD 3-Clause License")],
    "Apache-2.0": [*_editions("Apache-2.0"), APACHE_NOTICE, *_notices("Apache License, Version 2.0", "Apache License 2.0")],
    "GPL-2.0-only": [*_editions("GPL-2.0-only"),
                     *_notices("GNU General Public License, version 2", "GNU General Public License v2.0")],
    "GPL-3.0-only": [*_editions("GPL-3.0-only"),
                     *_notices("GNU General Public License, version 3", "GNU General Public License v3.0")],
    "LGPL-2.0-only": [*_editions("LGPL-2.0-only"),
                      *_notices("GNU Library General Public License, version 2", "GNU Library General Public License v2.0")],
    "LGPL-2.1-only": [*_editions("LGPL-2.1-only"),
                      *_notices("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1")],
    "LGPL-3.0-only": [*_editions("LGPL-3.0-only"),
                      *_notices("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0")],
    "AGPL-3.0-only": _notices("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0"),
    "MPL-2.0": [*_editions("MPL-2.0"), *_notices("Mozilla Public License, version 2.0", "Mozilla Public License 2.0")],
    "CC-BY-4.0": [*_editions("CC-BY-4.0"), *_notices("CC BY 4.0", "Creative Commons Attribution 4.0 International License")],
    "CC-BY-SA-4.0": [*_editions("CC-BY-SA-4.0"),
                     *_notices("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License")],
    "CC-BY-NC-4.0": _notices("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": [*_editions("CC0-1.0"), *_notices("CC0 1.0", "CC0 1.0 Universal")],
}
