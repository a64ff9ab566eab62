"""Text templates for common licences and licence notices, keyed by SPDX identifier."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One-line notice templates, each with a placeholder for the licence name.
_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under the terms of {}.",
)

# Licence names as they appear in notices.
_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 License",
    ),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_TERMS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
"""
_APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed
to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.
"""
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version.
"""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

# Full licence texts and file headers, plus the distinctive paragraph that identifies each licence.
_TEXTS = {
    "MIT": (_MIT_GRANT + _MIT_TERMS, _MIT_GRANT),
    "ISC": (_ISC_GRANT + _ISC_TERMS, _ISC_GRANT),
    "BSD-2-Clause": (_BSD_GRANT + _BSD_TERMS, _BSD_GRANT),
    "BSD-3-Clause": (
        _BSD_GRANT + _BSD_NO_ENDORSEMENT + _BSD_TERMS,
        _BSD_GRANT + _BSD_NO_ENDORSEMENT,
        _BSD_NO_ENDORSEMENT,
    ),
    "Apache-2.0": (_APACHE_GRANT + _APACHE_TERMS, _APACHE_GRANT),
    "MPL-2.0": (_MPL_NOTICE,),
    "GPL-2.0": (_GNU_GRANT.format("General", 2),),
    "GPL-3.0": (_GNU_GRANT.format("General", 3),),
    "LGPL-2.1": (_GNU_GRANT.format("Lesser General", 2.1),),
    "LGPL-3.0": (_GNU_GRANT.format("Lesser General", 3),),
    "AGPL-3.0": (_GNU_GRANT.format("Affero General", 3),),
    "Unlicense": (_UNLICENSE_NOTICE,),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
}

TEMPLATES = (
    *((licence, text) for licence, texts in _TEXTS.items() for text in texts),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in _NAMES),
    *(
        (licence, notice.format(name))
        for licence in _NAMES
        for name in _NAMES[licence]
        for notice in _NOTICES
    ),
)


def template_table(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with `licence` and `text` columns."""
    pairs = F.explode(
        F.from_json(F.lit(json.dumps(TEMPLATES)), "array<array<string>>")
    ).alias("pair")
    return (
        spark.range(1).select(pairs).selectExpr("pair[0] AS licence", "pair[1] AS text")
    )
