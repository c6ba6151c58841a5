"""Signatures of licences, one hand-written pattern per line.

Patterns are matched on lower-case words joined by single spaces, where
punctuation has become a space: "Version 2.0" reads "version 2 0".  A line
holds a label, a keyword that every match contains as a word, and a regular
expression.  The sections stand in order of priority: where a match lies
within one of an earlier section, it is dropped.
"""

#: Grants and notices that name one licence and its terms.
NOTICES = """
apache-2.0 | apache | licensed under the apache license version 2( 0)?
apache-2.0 | apache | apache license version 2 0 january 2004
apache-2.0 | apache | licensed to the apache software foundation( asf)? under one or more contributor license agreements
apache-1.1 | apache | apache software license version 1 1
apache-1.0 | apache | apache (software )?license version 1 0
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | mit | (released|licensed|distributed|available) under the( terms of the)? mit license
mit-0 | attribution | mit no attribution
x11 | x | permission .{0,200}except as contained in this notice the name of the x consortium
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | isc | (released|licensed|distributed) under the( terms of the)? isc license
hpnd | permission | permission to use copy modify and distribute this software and its documentation for any purpose( and without fee)? is hereby granted
ntp | permission | permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted
0bsd | bsd | (zero clause|0 clause) bsd license
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met( 1)? redistributions of source code .{0,400}materials provided with the distribution this software is provided
bsd-3-clause | endorse | redistribution and use in source and binary forms .{0,900}may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | redistribution and use in source and binary forms .{0,900}all advertising materials mentioning features or use of this software must display
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
gpl-3.0 | gnu | licensed under the gnu general public license version 3
gpl-2.0 | gnu | licensed under the gnu general public license version 2
gpl-3.0-or-later | gnu | under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or( at your option)? any later version
gpl-2.0-or-later | gnu | under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or( at your option)? any later version
gpl-1.0-or-later | gnu | under the terms of the gnu general public license as published by the free software foundation either version 1
gpl-3.0 | gnu | under the terms of( version 3 of)? the gnu general public license( as published by the free software foundation)? version 3( of the license)?
gpl-2.0 | gnu | under the terms of( version 2 of)? the gnu general public license( as published by the free software foundation)? version 2( of the license)?
lgpl-3.0-or-later | lesser | gnu lesser general public license as published by the free software foundation either version 3
lgpl-2.1-or-later | lesser | gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-2.0-or-later | library | gnu library general public license as published by the free software foundation either version 2
agpl-3.0-or-later | affero | gnu affero general public license as published by the free software foundation either version 3
gfdl-1.3 | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3
gfdl-1.2 | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 2
gfdl-1.1 | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 1
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0 | mozilla | the contents of this file are subject to the mozilla public license version 1 0
cddl-1.0 | distribution | the contents of this file are subject to the terms of the common development and distribution license
epl-2.0 | eclipse | made available under the terms of the eclipse public license( v ?| )2 0
epl-1.0 | eclipse | made available under the terms of the eclipse public license( v ?| )1 0
cpl-1.0 | common | made available under the terms of the common public license
ipl-1.0 | ibm | provided under the terms of the ibm public license
bsl-1.0 | boost | distributed under the boost software license version 1 0
bsl-1.0 | boost | boost software license version 1 0 august 17th 2003
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | verbatim | everyone is permitted to copy and distribute verbatim or modified copies of this license document .{0,120}you just do what the
artistic-2.0 | artistic | under the terms of the artistic license 2 0
artistic-1.0-perl | perl | under the same terms as perl( itself)?
psf-2.0 | python | python software foundation license version 2
ofl-1.1 | font | licensed under the sil open font license version 1 1
ms-pl | microsoft | (subject to|under) the microsoft public license
ms-rl | microsoft | (subject to|under) the microsoft reciprocal license
afl-3.0 | academic | licensed under the academic free license version 3 0
osl-3.0 | open | licensed under the open software license version 3 0
ecl-2.0 | educational | licensed under the educational community license version 2 0
eupl-1.2 | eupl | licensed under the eupl( version)? 1 2
eupl-1.1 | eupl | licensed under the eupl( version)? 1 1
upl-1.0 | universal | universal permissive license( v ?| )1 0
sspl-1.0 | server | under the terms of the server side public license version 1
busl-1.1 | business | licensed under the business source license 1 1
elastic-2.0 | elastic | licensed under the elastic license 2 0
postgresql | postgresql | (released|licensed) under the postgresql licen[sc]e
json | evil | the software shall be used for good not evil
beerware | beer | you can do whatever you want with this stuff .{0,120}buy me a beer
cc0-1.0 | waived | to the extent possible under law .{0,120}has waived all copyright and related or neighboring rights
cc0-1.0 | universal | cc0 1 0 universal
cc-by-4.0 | attribution | licensed under a creative commons attribution 4 0 international license
cc-by-3.0 | attribution | licensed under a creative commons attribution 3 0( unported)? license
cc-by-sa-4.0 | sharealike | licensed under a creative commons attribution sharealike 4 0 international license
cc-by-sa-3.0 | sharealike | licensed under a creative commons attribution sharealike 3 0( unported)? license
cc-by-sa-3.0 | alike | licensed under a creative commons attribution share alike 3 0( unported)? license
cc-by-nc-4.0 | noncommercial | licensed under a creative commons attribution noncommercial 4 0 international license
cc-by-nd-4.0 | noderivatives | licensed under a creative commons attribution noderivatives 4 0 international license
cc-by-nc-sa-4.0 | noncommercial | licensed under a creative commons attribution noncommercial sharealike 4 0 international license
cc-by-nc-nd-4.0 | noncommercial | licensed under a creative commons attribution noncommercial noderivatives 4 0 international license
odbl-1.0 | database | made available under the open database license
odc-by-1.0 | data | made available under the open data commons attribution license
pddl-1.0 | dedication | made available under the public domain dedication and license
ogl-uk-3.0 | government | contains public sector information licensed under the open government licence v3 0
ogl-uk-2.0 | government | contains public sector information licensed under the open government licence v2 0
openrail | openrail | licensed under the (creativeml |bigscience )?openrail( m)?
openrail | rail | licensed under the (creativeml |bigscience )?open rail( m)?
"""

#: Addresses of licence texts.
ADDRESSES = """
apache-2.0 | apache | apache org licenses license 2 0
apache-1.1 | apache | apache org licenses license 1 1
mit | opensource | opensource org licenses?( license| licenses)? mit
bsd-2-clause | opensource | opensource org licenses?( license)? bsd 2 clause
bsd-3-clause | opensource | opensource org licenses?( license)? bsd 3 clause
isc | opensource | opensource org licenses?( license)? isc
artistic-2.0 | opensource | opensource org licenses?( license)? artistic( license)? 2 0
gpl-2.0 | gnu | gnu org licenses (old licenses )?gpl 2 0
gpl-3.0 | gnu | gnu org licenses gpl 3 0
lgpl-2.1 | gnu | gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0 | gnu | gnu org licenses lgpl 3 0
agpl-3.0 | gnu | gnu org licenses agpl( 3 0)?
gfdl | gnu | gnu org (licenses|copyleft) fdl
gpl | gnu | gnu org (licenses|copyleft) gpl
lgpl | gnu | gnu org (licenses|copyleft) lesser
mpl-2.0 | mozilla | mozilla org mpl 2 0
mpl-1.1 | mozilla | mozilla org mpl 1 1|mozilla org mpl mpl 1 1
epl-2.0 | eclipse | eclipse org legal epl( v)? ?2 0
epl-1.0 | eclipse | eclipse org legal epl v10
bsl-1.0 | boost | boost org license 1 0
unlicense | unlicense | unlicense org
wtfpl | wtfpl | wtfpl net
ofl-1.1 | sil | scripts sil org ofl
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
pdm-1.0 | creativecommons | creativecommons org publicdomain mark 1 0
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-2.5 | creativecommons | creativecommons org licenses by 2 5
cc-by-2.0 | creativecommons | creativecommons org licenses by 2 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-sa-2.5 | creativecommons | creativecommons org licenses by sa 2 5
cc-by-sa-2.0 | creativecommons | creativecommons org licenses by sa 2 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nc-3.0 | creativecommons | creativecommons org licenses by nc 3 0
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nd-3.0 | creativecommons | creativecommons org licenses by nd 3 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | creativecommons | creativecommons org licenses by nc sa 3 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | creativecommons | creativecommons org licenses by nc nd 3 0
odbl-1.0 | opendatacommons | opendatacommons org licenses odbl
odc-by-1.0 | opendatacommons | opendatacommons org licenses by
pddl-1.0 | opendatacommons | opendatacommons org licenses pddl
ogl-uk-3.0 | nationalarchives | nationalarchives gov uk doc open government licence version 3
"""

#: Names of licences with a version or variant.
VERSIONS = """
gpl-3.0 | gnu | gnu general public license( v| version)? ?3( 0)?
gpl-2.0 | gnu | gnu general public license( v| version)? ?2( 0)?
gpl-3.0 | gplv3 | gplv3
gpl-2.0 | gplv2 | gplv2
gpl-3.0 | gpl | gpl( v ?| version | )3( 0)?
gpl-2.0 | gpl | gpl( v ?| version | )2( 0)?
lgpl-3.0 | lesser | gnu lesser general public license( v ?| version | )3( 0)?
lgpl-2.1 | lesser | gnu lesser general public license( v ?| version | )2 1
lgpl-2.0 | library | gnu library general public license( v ?| version | )2( 0)?
lgpl-3.0 | lgplv3 | lgplv3
lgpl-2.1 | lgplv2 | lgplv2 1
lgpl-3.0 | lgpl | lgpl( v ?| version | )3( 0)?
lgpl-2.1 | lgpl | lgpl( v ?| version | )2 1
agpl-3.0 | affero | gnu affero general public license( v ?| version | )3( 0)?
agpl-3.0 | agplv3 | agplv3
gfdl-1.3 | documentation | gnu free documentation license( v ?| version | )1 3
gfdl-1.2 | documentation | gnu free documentation license( v ?| version | )1 2
apache-2.0 | apache | apache( software)? license( v| version)? ?2( 0)?
apache-2.0 | apache | apache 2 0
mpl-2.0 | mozilla | mozilla public license( v ?| version | )2 0
mpl-1.1 | mozilla | mozilla public license( v ?| version | )1 1
epl-2.0 | eclipse | eclipse public license( v ?| version | )2 0
epl-1.0 | eclipse | eclipse public license( v ?| version | )1 0
bsd-2-clause | bsd | bsd 2 clause|(2|two) clause bsd|simplified bsd license
bsd-2-clause | freebsd | freebsd license
bsd-3-clause | bsd | bsd 3 clause|(3|three) clause bsd|(new|revised|modified) bsd license
bsd-4-clause | bsd | bsd 4 clause|(4|four) clause bsd|original bsd license
artistic-2.0 | artistic | artistic license( v ?| version | )2( 0)?
artistic-1.0 | artistic | artistic license( v ?| version | )1( 0)?
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nd-3.0 | cc | cc by nd 3 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-2.5 | cc | cc by sa 2 5
cc-by-4.0 | cc | cc by 4 0
cc-by-3.0 | cc | cc by 3 0
cc-by-2.5 | cc | cc by 2 5
cc-by-2.0 | cc | cc by 2 0
cc0-1.0 | cc0 | cc0( 1 0)?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by-nc | creative | creative commons attribution non ?commercial
cc-by-sa | sharealike | creative commons attribution sharealike
cc-by-sa | alike | creative commons attribution share alike
cc-by-nd | noderivatives | creative commons attribution noderivatives
"""

#: Plain names of licences.
NAMES = """
gpl | gnu | gnu general public licen[sc]e
gpl | gpl | (under|of) the gpl
lgpl | lesser | (gnu )?lesser general public licen[sc]e
lgpl | library | gnu library general public licen[sc]e
agpl | affero | (gnu )?affero general public licen[sc]e
gfdl | documentation | gnu free documentation licen[sc]e
apache | apache | apache (software )?licen[sc]e
mit | mit | mit( x11)? licen[sc]e
mit | expat | expat licen[sc]e
x11 | x11 | x11 licen[sc]e
isc | isc | isc licen[sc]e
bsd | bsd | bsd( style)? licen[sc]e
zlib | zlib | zlib( libpng)? licen[sc]e
libpng | libpng | libpng licen[sc]e
mpl | mozilla | mozilla public licen[sc]e
epl | eclipse | eclipse public licen[sc]e
cpl | common | common public licen[sc]e
cddl | common | common development and distribution licen[sc]e
bsl-1.0 | boost | boost software licen[sc]e
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl
artistic | artistic | artistic licen[sc]e
psf | python | python software foundation licen[sc]e
openssl | openssl | openssl licen[sc]e
php-3.0 | php | php licen[sc]e
ruby | ruby | ruby licen[sc]e
vim | vim | vim licen[sc]e
curl | curl | curl licen[sc]e
ncsa | ncsa | (university of illinois )?ncsa open source licen[sc]e
ofl | font | sil open font licen[sc]e
lppl | latex | latex project public licen[sc]e
qpl | q | q public licen[sc]e
nasa-1.3 | nasa | nasa open source agreement
w3c | w3c | w3c software( notice and)? licen[sc]e
eupl | european | european union public licen[sc]e
cecill | cecill | cecill( free software)? licen[sc]e( agreement)?
mulan-psl | mulan | mulan (permissive|psl) .{0,20}licen[sc]e
sspl | server | server side public licen[sc]e
busl | business | business source licen[sc]e
elastic | elastic | elastic licen[sc]e
odbl | database | open database licen[sc]e
ogl-uk | government | open government licen[sc]e
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc | cc | cc by nc
cc-by-nd | cc | cc by nd
cc-by-sa | cc | cc by sa
cc-by | cc | cc by
cc-by | creative | creative commons attribution
creative-commons | creative | creative commons licen[sc]e
llama | llama | llama [23]( [0-9])? community licen[sc]e( agreement)?
openrail | openrail | openrail( m)?
"""

#: Phrases that speak of rights without naming a licence.
STATEMENTS = """
public-domain | domain | (released|dedicated|placed|is) (in|into|to) the public domain
all-rights-reserved | reserved | all rights reserved
proprietary | proprietary | (confidential and proprietary|proprietary and confidential)
proprietary | prohibited | (unauthorized|any) (copying|reproduction|redistribution)( or redistribution)?( of this (file|document|work))? .{0,40}(strictly )?prohibited
proprietary | written | may not be (reproduced|copied|distributed) .{0,80}without( the)?( prior)? written (permission|consent)
non-commercial | noncommercial | for noncommercial (use|purposes) only
non-commercial | commercial | for non commercial (use|purposes) only
research-only | research | for research (use|purposes) only
"""

#: Sections from the highest priority to the lowest, each with the confidence of its matches.
SECTIONS = ((NOTICES, 1.0), (ADDRESSES, 0.95), (VERSIONS, 0.9), (NAMES, 0.8), (STATEMENTS, 0.5))
#: How source files state their licence by its short name; the label is what follows.
TAG = "spdx license identifier"
