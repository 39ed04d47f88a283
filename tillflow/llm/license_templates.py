"""Licence texts and notices as templates: optional regions may be missing, replaceable ones may hold any words."""

_PERMISSION_TO_DEAL = """
Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in
the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice <<beginOptional>>(including
the next paragraph)<<endOptional>> shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var:20>> BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_PERMISSION_TO_USE = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute
this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND <<var:20>> DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL <<var:20>> BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_REDISTRIBUTION = """
Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer.

<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce
the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""

_NO_ENDORSEMENT = """
<<beginOptional>>3.<<endOptional>> Neither the name of <<var:20>> nor the names of
<<var:10>> contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""

_AS_IS = """
THIS SOFTWARE IS PROVIDED BY <<var:20>> "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL <<var:20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# (label, template) pairs. Short notices come after the full texts.
LICENSE_TEMPLATES = (
    ("mit", _PERMISSION_TO_DEAL),
    ("isc", _PERMISSION_TO_USE),
    ("bsd-2-clause", _REDISTRIBUTION + _AS_IS),
    ("bsd-3-clause", _REDISTRIBUTION + _NO_ENDORSEMENT + _AS_IS),
    ("mit", "Released under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("mit", "Licensed under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("apache-2", "Licensed under the Apache License<<beginOptional>>,<<endOptional>> Version 2<<beginOptional>>.0<<endOptional>>"),
    ("cc-by-nc", "Licensed under <<beginOptional>>a<<endOptional>> CC BY-NC <<beginOptional>>4.0<<endOptional>>"),
    (
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial <<beginOptional>>4.0<<endOptional>>"
        " <<beginOptional>>International<<endOptional>> License",
    ),
    ("gpl-2", "under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License <<var:12>> version 2"),
    ("gpl-3", "under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License <<var:12>> version 3"),
    ("all-rights-reserved", "All rights reserved"),
)
