"""Signature rules for license statements, in order of priority.

A rule is one line, ``label | keyword | pattern``.  The pattern is matched
against a text's lower-case words joined by single spaces, between word
borders; the keyword is a word every match contains, and only texts that hold
it are searched.  ``#`` before a label marks the phrases that are reported
wherever they stand, even inside a longer statement.

Repeats of a group are bounded: the matcher calls itself for each, so a long
text could use up its stack.
"""

RULES = r"""
#cc-by | cc | cc by
#gpl | general | general public license
#reserved | rights | all rights reserved
spdx | spdx | spdx license identifier [a-z0-9]+(?: [0-9]+){0,2}(?: only| or later)?
apache-2.0 | apache | apache license version 2(?: 0)?
apache-2.0 | apache | apache (?:software )?license v?2(?: 0)?
apache-2.0 | apache | apache 2(?: 0)? licen[sc]ed?
apache-2.0 | apache | www apache org licenses license 2 0(?: txt| html)?
apache-1.1 | apache | apache (?:software )?license (?:version |v )?1 1
apache-1.0 | apache | apache (?:software )?license (?:version |v )?1 0
apache | apache | licensed to the apache software foundation asf under one or more contributor license agreements
apache | apache | (?:under )?(?:the )?apache (?:software )?license
mit | mit | (?:released |licensed |distributed |available |published )?under (?:the )?(?:terms of the )?mit licen[sc]e
mit | mit | mit licen[sc]ed?
mit | mit | opensource org licenses mit(?: license)?(?: php)?
mit | charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0 | mit | mit no attribution
x11 | x11 | x11 license
isc | isc | isc license
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | 0bsd | 0bsd(?: license)?
0bsd | bsd | zero clause bsd
bsd-2-clause | bsd | (?:simplified|freebsd) bsd license
bsd-2-clause | bsd | bsd 2 clause(?: license)?
bsd-2-clause | bsd | 2 clause bsd(?: license)?
bsd-2-clause | bsd | two clause bsd(?: license)?
bsd-3-clause | bsd | (?:new|revised|modified) bsd license
bsd-3-clause | bsd | bsd 3 clause(?: license)?
bsd-3-clause | bsd | 3 clause bsd(?: license)?
bsd-3-clause | bsd | three clause bsd(?: license)?
bsd-4-clause | bsd | (?:original|old) bsd license
bsd-4-clause | bsd | bsd 4 clause(?: license)?
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
bsd | bsd | bsd (?:style )?licen[sc]ed?
gpl-3.0-or-later | gnu | gnu general public license(?: as published by the free software foundation)? (?:either )?(?:version |v )3(?: 0)? (?:of the license )?or (?:at your option )?any later version
gpl-3.0 | gnu | gnu general public license (?:version |v )?3(?: 0)?
gpl-3.0 | gnu | gnu gpl ?(?:version |v )?3(?: 0)?
gpl-3.0 | gplv3 | (?:gnu )?gplv3
gpl-3.0 | gpl | gpl (?:version |v )?3(?: 0)?
gpl-2.0-or-later | gnu | gnu general public license(?: as published by the free software foundation)? (?:either )?(?:version |v )2(?: 0)? (?:of the license )?or (?:at your option )?any later version
gpl-2.0 | gnu | gnu general public license (?:version |v )?2(?: 0)?
gpl-2.0 | gnu | gnu gpl ?(?:version |v )?2(?: 0)?
gpl-2.0 | gplv2 | (?:gnu )?gplv2
gpl-2.0 | gpl | gpl (?:version |v )?2(?: 0)?
gpl-1.0 | gnu | gnu general public license (?:version |v )?1(?: 0)?
gpl | gnu | gnu general public license
gpl | gpl | (?:under )?(?:the )?(?:gnu )?gpl
lgpl-3.0 | lesser | gnu lesser general public license (?:version |v )?3(?: 0)?
lgpl-3.0 | lgplv3 | lgplv3
lgpl-3.0 | lgpl | lgpl (?:version |v )?3(?: 0)?
lgpl-2.1 | lesser | gnu lesser general public license (?:version |v )?2 1
lgpl-2.1 | lgpl | lgpl (?:version |v )?2 1
lgpl-2.0 | library | gnu library general public license(?: (?:version |v )?2(?: 0)?)?
lgpl | lesser | (?:gnu )?lesser general public license
lgpl | lgpl | (?:gnu )?lgpl
agpl-3.0 | affero | gnu affero general public license(?: (?:version |v )?3(?: 0)?)?
agpl-3.0 | agplv3 | agplv3
agpl-3.0 | agpl | agpl (?:version |v )?3(?: 0)?
agpl-1.0 | affero | affero general public license (?:version |v )?1(?: 0)?
agpl | agpl | (?:gnu )?agpl
gfdl-1.3 | documentation | gnu free documentation license (?:version |v )?1 3
gfdl-1.2 | documentation | gnu free documentation license (?:version |v )?1 2
gfdl-1.1 | documentation | gnu free documentation license (?:version |v )?1 1
gfdl | documentation | gnu free documentation license
gfdl | gfdl | (?:gnu )?gfdl
gpl-classpath-exception | classpath | classpath exception
gpl-linking-exception | linking | linking exception
gpl | warranty | this program is distributed in the hope that it will be useful but without any warranty
mpl-2.0 | mozilla | mozilla public license (?:version |v )?2(?: 0)?
mpl-2.0 | mpl | mpl (?:version |v )?2(?: 0)?
mpl-1.1 | mozilla | mozilla public license (?:version |v )?1 1
mpl-1.0 | mozilla | mozilla public license (?:version |v )?1 0
mpl | mozilla | mozilla public license
npl | netscape | netscape public license
epl-2.0 | eclipse | eclipse public license (?:version |v )?2(?: 0)?
epl-1.0 | eclipse | eclipse public license (?:version |v )?1(?: 0)?
epl | eclipse | eclipse public license
edl-1.0 | eclipse | eclipse distribution license(?: (?:version |v )?1(?: 0)?)?
cpl-1.0 | common | common public license(?: (?:version |v )?1(?: 0)?)?
cpal-1.0 | cpal | cpal(?: (?:version |v )?1(?: 0)?)?
cpal-1.0 | attribution | common public attribution license(?: (?:version |v )?1(?: 0)?)?
cddl-1.1 | cddl | cddl (?:version |v )?1 1
cddl-1.0 | cddl | cddl(?: (?:version |v )?1(?: 0)?)?
cddl | distribution | common development and distribution license
eupl-1.2 | eupl | eupl (?:version |v )?1 2
eupl-1.1 | eupl | eupl (?:version |v )?1 1
eupl | european | european union public licen[sc]e
osl-3.0 | osl | osl (?:version |v )?3(?: 0)?
osl-3.0 | open | open software license(?: (?:version |v )?3(?: 0)?)?
afl-3.0 | academic | academic free license(?: (?:version |v )?3(?: 0)?)?
artistic-2.0 | artistic | artistic license (?:version |v )?2(?: 0)?
artistic-1.0 | artistic | artistic license(?: (?:version |v )?1(?: 0)?)?
perl | perl | same terms as perl(?: itself)?
bsl-1.0 | boost | boost software license(?: (?:version |v )?1(?: 0)?)?
busl-1.1 | business | business source license(?: (?:version |v )?1 1)?
sspl-1.0 | sspl | sspl(?: (?:version |v )?1)?
sspl-1.0 | server | server side public license(?: (?:version |v )?1)?
elastic-2.0 | elastic | elastic license(?: (?:version |v )?2(?: 0)?)?
commons-clause | clause | commons clause(?: license condition)?
zlib | zlib | zlib(?: libpng)? license
zlib | misrepresented | the origin of this software must not be misrepresented
libpng | libpng | libpng license
openssl | openssl | openssl(?: toolkit)? license
ssleay | ssleay | ssleay license
curl | curl | curl license
unlicense | unlicense | the unlicense
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | wtfpl | wtfpl
beerware | beerware | beerware(?: license)?
json | evil | the software shall be used for good not evil
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
python-2.0 | python | python software foundation license(?: (?:version |v )?2)?
psf | psf | psf license
php-3.01 | php | php license(?: (?:version |v )?3 01)?
ruby | ruby | ruby license
postgresql | postgresql | postgresql license
vim | vim | vim license
w3c | w3c | w3c software (?:notice and )?(?:and document )?license
ncsa | ncsa | (?:university of illinois )?ncsa open source license
upl-1.0 | universal | universal permissive license(?: (?:version |v )?1(?: 0)?)?
ecl-2.0 | educational | educational community license(?: (?:version |v )?2(?: 0)?)?
mulan-psl-2.0 | mulan | mulan permissive software license(?: (?:version |v )?2)?
blueoak-1.0.0 | oak | blue oak model license
hippocratic | hippocratic | hippocratic license
ofl-1.1 | sil | sil open font license(?: (?:version |v )?1 1)?
ofl-1.1 | font | open font license(?: (?:version |v )?1 1)?
ofl-1.1 | ofl | ofl (?:version |v )?1 1
lppl | latex | latex project public license(?: (?:version |v )?1 3c?)?
cecill | cecill | cecill(?: (?:b|c))?(?: (?:version |v )?2(?: [01])?)?
intel | intel | intel open source license
ibm-pl | ibm | ibm public license(?: (?:version |v )?1(?: 0)?)?
qpl | public | (?:qt|q) public license
sun | sun | sun (?:community source|industry standards source|public) license
oracle-bcl | oracle | oracle binary code license(?: agreement)?
odbl-1.0 | database | open (?:data commons open )?database license(?: (?:version |v )?1(?: 0)?)?
odbl-1.0 | odbl | odbl(?: (?:version |v )?1(?: 0)?)?
odc-by-1.0 | commons | open data commons attribution license(?: (?:version |v )?1(?: 0)?)?
pddl-1.0 | dedication | (?:open data commons )?public domain dedication and license
cdla | cdla | cdla (?:permissive|sharing)(?: (?:version |v )?[12](?: 0)?)?
ogl-3.0 | government | open government licen[sc]e(?: (?:version |v )?3(?: 0)?)?
cc0-1.0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc0-1.0 | zero | creative commons zero(?: (?:version |v )?1(?: 0)?)?
cc0-1.0 | publicdomain | creativecommons org publicdomain zero 1 0
cc-by-nc-nd-4.0 | cc | cc by nc nd (?:version |v )?4 0
cc-by-nc-nd-3.0 | cc | cc by nc nd (?:version |v )?3 0
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-nd | noderivatives | (?:creative commons )?attribution noncommercial noderivatives(?: [1-4] [05])?(?: international)?
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd(?: [1-4] [05])?
cc-by-nc-sa-4.0 | cc | cc by nc sa (?:version |v )?4 0
cc-by-nc-sa-3.0 | cc | cc by nc sa (?:version |v )?3 0
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-sa | sharealike | (?:creative commons )?attribution noncommercial sharealike(?: [1-4] [05])?(?: international)?
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa(?: [1-4] [05])?
cc-by-nc-4.0 | cc | cc by nc (?:version |v )?4 0
cc-by-nc-3.0 | cc | cc by nc (?:version |v )?3 0
cc-by-nc-2.0 | cc | cc by nc (?:version |v )?2 0
cc-by-nc | cc | cc by nc
cc-by-nc | attribution | (?:creative commons )?attribution non ?commercial(?: [1-4] [05])?(?: international)?
cc-by-nc | creativecommons | creativecommons org licenses by nc(?: [1-4] [05])?
cc-by-nd-4.0 | cc | cc by nd (?:version |v )?4 0
cc-by-nd-3.0 | cc | cc by nd (?:version |v )?3 0
cc-by-nd | cc | cc by nd
cc-by-nd | noderivatives | (?:creative commons )?attribution noderivatives(?: [1-4] [05])?(?: international)?
cc-by-nd | creativecommons | creativecommons org licenses by nd(?: [1-4] [05])?
cc-by-sa-4.0 | cc | cc by sa (?:version |v )?4 0
cc-by-sa-3.0 | cc | cc by sa (?:version |v )?3 0
cc-by-sa-2.5 | cc | cc by sa (?:version |v )?2 5
cc-by-sa-2.0 | cc | cc by sa (?:version |v )?2 0
cc-by-sa | cc | cc by sa
cc-by-sa | attribution | (?:creative commons )?attribution share ?alike(?: [1-4] [05])?(?: international)?
cc-by-sa | creativecommons | creativecommons org licenses by sa(?: [1-4] [05])?
cc-by-4.0 | cc | cc by (?:version |v )?4 0
cc-by-3.0 | cc | cc by (?:version |v )?3 0
cc-by-2.5 | cc | cc by (?:version |v )?2 5
cc-by-2.0 | cc | cc by (?:version |v )?2 0
cc-by-4.0 | attribution | (?:creative commons )?attribution 4 0 international(?: license)?
cc-by | attribution | creative commons attribution(?: [1-4] [05])?(?: license)?
cc-by | creativecommons | creativecommons org licenses by(?: [1-4] [05])?
cc | creative | (?:under )?(?:a )?creative commons license
cc | rights | some rights reserved
openrail | openrail | openrail(?: m)?
openrail | rail | (?:creativeml )?open rail m(?: license)?
llama | llama | llama [234](?: [0-9])? community license(?: agreement)?
gemma | gemma | gemma terms of use
public-domain | domain | (?:released |placed |dedicated )?(?:in|into|to|under) the public domain
public-domain | domain | public domain (?:dedication|mark|work|software|notice)
proprietary | proprietary | proprietary and confidential
proprietary | proprietary | proprietary (?:license|software)
proprietary | reproduced | no part of this (?:publication|book|work|document|site) may be reproduced
proprietary | permission | (?:may not be|not to be) (?:reproduced|copied|redistributed) without (?:prior |written |express ){0,8}permission
proprietary | prohibited | unauthori[sz]ed (?:copying|use|reproduction|distribution)(?: [a-z]+){0,8} (?:is )?(?:strictly )?prohibited
eula | eula | (?:under )?(?:the )?(?:this )?eula
eula | agreement | end user licen[sc]e agreement
shareware | shareware | this (?:program|software) is shareware
freeware | freeware | this (?:program|software) is freeware
non-commercial | commercial | for (?:personal and )?non commercial (?:use|purposes)(?: only)?
non-commercial | noncommercial | for noncommercial (?:use|purposes)(?: only)?
research-only | research | for research (?:use|purposes) only
patent-grant | patent | (?:additional )?(?:grant of )?patent (?:rights|license)(?: grant)?
copyright | copyright | copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?(?: by)?
copyright | copyright | copyright notice
dual | dual | dual licen[sc]ed?(?: under)?
license-file | license | see (?:the )?license (?:file|txt|md)(?: for details)?
license-hint | license | use of this source code is governed by(?: an?| the)?(?: [a-z0-9]+){1,3} license
license-hint | licensed | licensed under(?: the)?(?: terms of(?: the)?)?(?: [a-z0-9]+){1,3} license
""".strip()


def parse(rules: str = RULES) -> list[dict]:
    """The rules as rows: priority, label, whether always reported, keyword and pattern."""
    rows = []
    for priority, line in enumerate(rules.splitlines()):
        label, keyword, pattern = line.split(" | ", 2)
        rows.append({"priority": priority, "label": label.lstrip("#"), "base": label.startswith("#"),
                     "keyword": keyword, "pattern": f"(?<= )(?:{pattern})(?= )"})
    return rows
