"""Reference texts used to train the licence classifier and confirm its predictions."""

# Licence names and SPDX identifiers, keyed by family.
NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "bsd": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": (
        "Creative Commons Attribution 4.0 International",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "CC BY-SA", "CC BY-SA 4.0"),
    "gfdl": ("GNU Free Documentation License", "GFDL-1.3"),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "isc": ("ISC License",),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT License", "MIT Licence", "MIT-style license"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "public-domain": ("CC0 1.0", "Creative Commons Zero", "Public Domain Dedication"),
}

# Sentences that identify a licence without naming it, keyed by family. Most quote the licence text.
CLAUSES = {
    "apache": (
        "you may not use this file except in compliance with the License",
        'software distributed under the License is distributed on an "AS IS" BASIS',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
        "SPDX-License-Identifier: ISC",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all copies",
        "SPDX-License-Identifier: MIT",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "No part of this publication may be reproduced without prior written permission",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
}

# Format strings for citing a licence by name.
CITATIONS = (
    "{}",
    "Available under {} terms",
    "Distributed under the {}; see the LICENSE file for details",
    "Licensed under the {}",
    "Released under the {}",
    "SPDX-License-Identifier: {}",
    "This work is licensed under a {}",
    "Use of this source code is governed by the {}",
    "You can redistribute it and/or modify it under the terms of the {}",
)

# Hard negatives: synthetic phrases that share words with notices but name no licence listed above.
DECOYS = (
    "Acme Community License, Version 2.0",
    "all seats are reserved",
    "an Apache web server",
    "attribution of the painting",
    "cc the whole team by 4.0",
    "creative work in the commons",
    "fishing license",
    "free software and its documentation",
    "general public",
    "GNU tools on a BSD system",
    "human rights for all",
    "MIT students",
    "Mozilla browser, version 3.0",
    "public domain name",
    "terms of the agreement",
)
