"""Detection rules for public licences and rights notices, in priority order.

Patterns are matched against normalised text (lowercase words joined by single spaces), so
"GPL-2.0+" becomes ``gpl 2 0``. A pattern matches whole words and must start with a keyword or a
parenthesised alternation of keywords. The wording comes from licence names and standard notices.
"""

import re
from dataclasses import dataclass

_FIRST_WORD_PATTERN = re.compile(r"([a-z0-9]+|\([a-z0-9|]+\))(?= |\( |$)")


@dataclass(frozen=True)
class Rule:
    """A licence label, its signature regex, and the confidence of a single match."""

    label: str
    pattern: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        keyword_match = _FIRST_WORD_PATTERN.match(self.pattern)
        if not keyword_match:
            raise ValueError(
                f"a signature must open with its keyword: {self.pattern!r}"
            )
        return keyword_match[1].strip("()").split("|")


_PATTERN_MACROS = {
    "<license>": "licen[cs]e",
    "<v>": "(version |ver |v ?)?",
    "<few>": "( [^ ]+){0,8}?",
    "<fsf>": "as published by the free software foundation",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(s|atives|ative works)",
    "<sa>": "share ?alike",
    "<ccv>": "( [1-4] [05])?( international| unported| generic)?",
}


def _parse_rules(confidence: float, table: str, prefix: str = "") -> list[Rule]:
    """Expand macros and parse each ``label pattern`` line into a rule."""
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    lines = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [Rule(label, prefix + pattern, confidence) for label, pattern in lines]


_SPDX_PATTERNS = """
    mit-0           mit 0
    mit             mit
    apache-2.0      apache 2 0
    apache-1.1      apache 1 1
    gpl-3.0         gpl 3 0( only| or later)?
    gpl-2.0         gpl 2 0( only| or later)?
    lgpl-3.0        lgpl 3 0( only| or later)?
    lgpl-2.1        lgpl 2 1( only| or later)?
    lgpl-2.0        lgpl 2 0( only| or later)?
    agpl-3.0        agpl 3 0( only| or later)?
    gfdl            gfdl 1 [123]( only| or later)?
    bsd-4-clause    bsd 4 clause
    bsd-3-clause    bsd 3 clause
    bsd-2-clause    bsd 2 clause
    0bsd            0bsd
    isc             isc
    mpl-2.0         mpl 2 0
    mpl-1.1         mpl 1 1
    epl-2.0         epl 2 0
    epl-1.0         epl 1 0
    cddl            cddl 1 [01]
    eupl            eupl 1 [012]
    boost           bsl 1 0
    busl            busl 1 1
    artistic-2.0    artistic 2 0
    zlib            zlib
    unlicense       unlicense
    cc0             cc0 1 0
    ofl             ofl 1 [01]
    python          (python|psf) 2 0
    postgresql      postgresql
    ncsa            ncsa
"""

_LICENSE_TEXT_PATTERNS = """
    mit             permission is hereby granted free of charge to any person obtaining a copy
    mit             above copyright notice and this permission notice<few> included in all copies
    boost           permission is hereby granted free of charge to any person or organization
    ofl             permission is hereby granted free of charge<few> a copy of the font software
    unicode         permission is hereby granted free of charge<few> copy of the unicode data files
    ncsa            neither the names of<few> nor the names of its contributors may be used
    isc             permission to use copy modify and( or)? distribute this software<few> or without
    hpnd            permission to use copy modify( and)? distribute<few> and its documentation
    postgresql      permission to use copy modify and distribute<few><few> a written agreement
    bsd             redistribution and use in source and binary forms with or without modification
    bsd             redistributions of source code must retain the( above)? copyright notice
    bsd             redistributions in binary form must reproduce the above copyright notice
    bsd-3-clause    neither the name of<few> nor the names of (its|their) contributors may be used
    bsd-4-clause    advertising materials mentioning features or use of this software must display
    zlib            altered source versions must be plainly marked as such
    zlib            origin of this software must not be misrepresented
    apache-2.0      licensed to the apache software foundation( asf)? under one or more contributor
    apache          unless required by applicable law or agreed to in writing software distributed
    gpl-3.0         gnu general public <license> <fsf> (either )?version 3
    gpl-2.0         gnu general public <license> <fsf> (either )?version 2
    lgpl-3.0        gnu lesser general public <license> <fsf> (either )?version 3
    lgpl-2.1        gnu lesser general public <license> <fsf> (either )?version 2 1
    lgpl-2.0        gnu library general public <license> <fsf> (either )?version 2
    agpl-3.0        gnu affero general public <license> <fsf> (either )?version 3
    gfdl            permission is granted to copy distribute and or modify this document
    gfdl            invariant sections( with)? no front cover texts and( with)? no back cover texts
    fsfap           copying and distribution of this file with or without modification are permitted
    mpl-2.0         subject to the terms of the mozilla public <license> v 2 0
    mpl-2.0         incompatible with secondary licenses as defined by the mozilla public <license>
    epl             accompanying materials are made available under the terms of the eclipse
    unlicense       unencumbered software released into the public domain
    cc0             waived all copyright and related or neighbou?ring rights
    cc0             dedicated all copyright and related and neighbou?ring rights<few> public domain
    beerware        stuff is worth it you can buy me a beer in return
    json            software shall be used for good not evil
    openssl         developed by the openssl project for use in the openssl toolkit
    perl            redistribute it and or modify it under the same terms as perl itself
    blessing        disclaims copyright to this source code in place of a legal notice
    commons-clause  commons clause <license> condition
    proprietary     (unauthorised|unauthorized) copying of this file<few> is strictly prohibited
    proprietary     publication may be reproduced<few><few><few> without<few> permission
    proprietary     reproduction( in whole or in part)? without<few> is( strictly)? prohibited
    proprietary     published broadcast rewritten or redistributed
"""

_URL_PATTERNS = """
    cc-by-nc-nd     creativecommons org licenses by nc nd
    cc-by-nc-sa     creativecommons org licenses by nc sa
    cc-by-nc        creativecommons org licenses by nc
    cc-by-nd        creativecommons org licenses by nd
    cc-by-sa        creativecommons org licenses by sa
    cc-by           creativecommons org licenses by
    cc0             creativecommons org publicdomain zero
    public-domain   creativecommons org publicdomain mark
    apache-2.0      apache org licenses license 2 0
    agpl            gnu org licenses agpl
    lgpl            gnu org (licenses|copyleft)( old licenses)? (lgpl|lesser)
    gpl             gnu org (licenses|copyleft)( old licenses)? gpl
    gfdl            gnu org (licenses|copyleft) fdl
    mit             opensource org licenses? mit
    bsd-3-clause    opensource org licenses? bsd 3 clause
    bsd-2-clause    opensource org licenses? bsd 2 clause
    isc             opensource org licenses? isc
    mpl-2.0         mozilla org( en us)? mpl 2 0
    epl-2.0         eclipse org legal epl (2 0|v20)
    epl-1.0         eclipse org legal epl v10
    boost           boost org license 1 0
    unlicense       unlicense org
    ofl             sil org ofl
    odbl            opendatacommons org licenses odbl
    odc-by          opendatacommons org licenses by
    pddl            opendatacommons org licenses pddl
"""

_VERSION_PATTERNS = """
    apache-2.0      apache( software)? <license> <v>2( 0)?
    apache-2.0      apache <v>2( 0)? <license>d?
    apache-1.1      apache( software)? <license> <v>1 1
    apache-1.0      apache( software)? <license> <v>1 0
    agpl-3.0        affero general public <license> <v>3( 0)?
    agpl-3.0        agpl <v>3( 0)?
    agpl-3.0        (agplv3|agpl3)
    lgpl-3.0        lesser general public <license> <v>3( 0)?
    lgpl-3.0        lgpl <v>3( 0)?
    lgpl-3.0        (lgplv3|lgpl3)
    lgpl-2.1        lesser general public <license> <v>2 1
    lgpl-2.1        lgpl <v>2 1
    lgpl-2.1        (lgplv2|lgpl2) 1
    lgpl-2.0        library general public <license> <v>2( 0)?
    lgpl-2.0        (lgplv2|lgpl2)
    gpl-3.0         general public <license> <v>3( 0)?
    gpl-3.0         gpl <v>3( 0)?
    gpl-3.0         (gplv3|gpl3)
    gpl-2.0         general public <license> <v>2( 0)?
    gpl-2.0         gpl <v>2( 0)?
    gpl-2.0         (gplv2|gpl2)
    gpl-1.0         general public <license> <v>1( 0)?
    mpl-2.0         mozilla public <license> <v>2( 0)?
    mpl-2.0         mpl <v>2 0
    mpl-1.1         mozilla public <license> <v>1 1
    mpl-1.1         mpl <v>1 1
    epl-2.0         eclipse public <license> <v>2( 0)?
    epl-1.0         eclipse public <license> <v>1( 0)?
    artistic-2.0    artistic <license> <v>2( 0)?
    artistic-1.0    artistic <license> <v>1( 0)?
    bsd-4-clause    bsd (4|four) clause( <license>)?
    bsd-4-clause    original bsd <license>
    bsd-3-clause    bsd (3|three) clause( <license>)?
    bsd-3-clause    (3|three) clause bsd( <license>)?
    bsd-3-clause    (new|modified|revised) bsd <license>
    bsd-2-clause    bsd (2|two) clause( <license>)?
    bsd-2-clause    (2|two) clause bsd( <license>)?
    bsd-2-clause    simplified bsd <license>
    bsd-2-clause    freebsd <license>
    0bsd            bsd zero clause( <license>)?
    0bsd            zero clause bsd( <license>)?
    mit-0           mit no attribution( <license>)?
    cc-by-nc-nd     cc by nc nd<ccv>
    cc-by-nc-sa     cc by nc sa<ccv>
    cc-by-nc        cc by nc<ccv>
    cc-by-nd        cc by nd<ccv>
    cc-by-sa        cc by sa<ccv>
    cc-by           cc by ([1-4] [05]|<license>)
    cc-by-nc-nd     attribution <nc> <nd><ccv>
    cc-by-nc-sa     attribution <nc> <sa><ccv>
    cc-by-nc        attribution <nc><ccv>
    cc-by-nd        attribution <nd><ccv>
    cc-by-sa        attribution <sa><ccv>
    cc-by-nc        attribution pas d utilisation commerciale
    cc-by-sa        attribution partage dans les m[eêÊ]mes conditions
    cc-by-nc        namensnennung nicht ?kommerziell
    cc-by-sa        namensnennung weitergabe unter gleichen bedingungen
    cc-by-nc        reconocimiento no ?comercial
    cc-by-sa        reconocimiento compartir ?igual
    cc-by           creative commons (attribution|namensnennung|reconocimiento)<ccv>
    cc0             creative commons (zero|cc0)
    cc0             cc0 1 0( universal)?( public domain dedication)?
"""

_NAME_PATTERNS = """
    agpl            affero (general public <license>|gpl)
    lgpl            (lesser|library)( gnu)? general public <license>
    lgpl            gnu (lgpl|lesser gpl)
    gfdl            gnu (free documentation <license>|fdl)
    gpl             gnu (gpl|public <license>)
    gpl             general public licence
    gpl             gpl <license>d?
    gpl             licence publique g[eéÉ]n[eéÉ]rale( gnu)?
    gpl             licencia p[uúÚ]blica general( de)?( gnu)?
    mit             mit (licence|licen[cs]ed|style <license>)
    mit             (licence|licencia) mit
    mit             expat <license>
    x11             x11 <license>
    apache          apache (licence|lizenz|licen[cs]ed|software <license>)
    apache          (licence|licencia) apache
    bsd             bsd( style| like)? (<license>d?|lizenz)
    isc             isc <license>
    mpl             mozilla public <license>
    npl             netscape public <license>
    epl             eclipse public <license>
    edl             eclipse distribution <license>
    cpl             common public <license>
    cpal            common public attribution <license>
    cddl            common development and distribution <license>
    eupl            european union public <license>
    eupl            eupl <v>1 [012]
    cecill          cecill( [bc])?( free software)? <license>
    osl             open software <license>
    afl             academic free <license>
    ecl             educational community <license>
    ms-pl           microsoft public <license>
    ms-rl           microsoft reciprocal <license>
    apsl            apple public source <license>
    ipl             ibm public <license>
    upl             universal permissive <license>
    boost           boost software <license>
    zlib            zlib( libpng)? <license>
    python          python software foundation <license>
    php             php <license> <v>3
    ruby            ruby <license>
    zpl             zope public <license>
    postgresql      postgresql <license>
    openssl         openssl <license>
    openldap        openldap public <license>
    ncsa            ncsa open source <license>
    w3c             w3c (software|document)( notice and)? <license>
    lppl            latex project public <license>
    ofl             open font <license>
    sleepycat       sleepycat( public)? <license>
    mulan           mulan (permissive software <license>|psl)
    blueoak         blue oak model <license>
    artistic        (perl|clarified) artistic <license>
    beerware        (beerware|beer)( ware)? <license>
    wtfpl           wtfpl
    unlicense       unlicense
    sspl            server side public <license>
    busl            business source <license>
    elastic         elastic <license>
    polyform        polyform (noncommercial|shield|strict|small business|perimeter|free trial)
    hippocratic     hippocratic <license>
    openrail        (openrail|creativeml)( open ?rail)? m
    odbl            open database <license>
    odc-by          open data commons attribution <license>
    pddl            public domain dedication and <license>
    cdla            community data <license> agreement
    ogl             open government <license>
    etalab          licence ouverte
    dl-de           datenlizenz deutschland
    opl             open publication <license>
    art-libre       licence art libre
    cc0             cc0
    cc              creative commons( public)? (<license>|lizenz)
    cc              (licence|licencia) creative commons
"""

_NOTICE_PATTERNS = """
    public-domain   (released|placed|dedicated) (into|in|to) the public domain
    public-domain   public domain (mark|dedication)
    public-domain   gemeinfrei
    rights-reserved all rights reserved
    rights-reserved alle rechte vorbehalten
    rights-reserved tous droits r[eéÉ]serv[eéÉ]s
    rights-reserved todos los derechos reservados
    rights-reserved todos os direitos reservados
    rights-reserved tutti i diritti( sono)? riservati
    rights-reserved alle rechten voorbehouden
    proprietary     proprietary and confidential
    proprietary     confidential and proprietary
    proprietary     end user <license> agreement
    non-commercial  (non|personal)( and)?( non)? commercial (use|purposes) only
    non-commercial  (research|educational|academic) (use|purposes) only
"""

BASE_RULES = (
    Rule("mit", "mit license", 0.8),
    Rule("apache", "apache license", 0.8),
    Rule("gpl", "general public license", 0.8),
)

RULES = (
    *_parse_rules(0.99, _SPDX_PATTERNS, prefix="spdx license identifier "),
    *_parse_rules(0.97, _LICENSE_TEXT_PATTERNS),
    *_parse_rules(0.95, _URL_PATTERNS),
    *_parse_rules(0.9, _VERSION_PATTERNS),
    *_parse_rules(0.8, _NAME_PATTERNS),
    *BASE_RULES,
    *_parse_rules(0.6, _NOTICE_PATTERNS),
)
