"""Notices by which texts name their licence, by family."""

TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL v3 license.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0": (
        "Released under the CC0 1.0 public domain license.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
}

#: What tells variants of a licence apart: words that name this one, and words that
#: name another one that reads much the same.
VARIANTS = {
    "Apache-2.0": (r"2\.0|LICENSE-2", r"(version|license),? 1\.\d"),
    "GPL-3.0": (r"(version|v)\.? ?3|3\.0", r"affero|lesser|(version|v)\.? ?2|2\.0"),
    "LGPL-3.0": (r"(version|v)\.? ?3|3\.0", r"(version|v)\.? ?2|2\.[01]"),
    "BSD-3-Clause": (r"3-clause|BSD-style", r"[0124]-clause"),
    "MPL-2.0": (r"2\.0", r"1\.[01]"),
    "CC-BY": (r"CC BY \d|Attribution \d", r"\bBY-(SA|NC|ND)|ShareAlike|NonCommercial|NoDerivatives"),
    "CC-BY-SA": (r"BY-SA|Attribution-ShareAlike", r"BY-N[CD]|NonCommercial|NoDerivatives"),
    "CC-BY-NC": (r"BY-NC \d|NonCommercial \d", r"NC-(SA|ND)|NonCommercial-|NoDerivatives"),
}

#: A sentence that denies its licence.
DENIAL = r"\b(not|never|no longer)\s+(be\s+|been\s+)?(released|licen[cs]ed|distributed|available|covered|published|under)\b"

#: Sentences that speak of licences but grant none of the above.  The first half
#: teaches the learner, the second half tells how sure it must be.
OTHERS = (
    "A driving licence is needed to rent a car.",
    "The city issued a new license to the restaurant last year.",
    "Copyright by the author. All rights reserved.",
    "Written permission of the publisher is required.",
    "The seller gives no warranty for the goods.",
    "He lost his fishing license under the bridge.",
    "See the license for details.",
    "This work is licensed under other terms.",
    "Licensed under the Eclipse Public License 2.0.",
    "Released under the ISC license.",
    "Released under the terms of the Artistic License.",
    "Her licence to practise medicine was renewed in May.",
    "Licensed under the Boost Software License, Version 1.0.",
    "Released under the zlib license.",
    "This software is under a commercial license; contact the seller.",
    "The broadcaster pays a licence fee for each song.",
    "Permission to land was refused by the tower.",
    "No part of this book may be copied without permission.",
    "The warranty ends two years after the purchase.",
    "Licensed under the European Union Public Licence 1.2.",
)
