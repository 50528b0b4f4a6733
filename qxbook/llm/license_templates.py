"""Default license notice templates for the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The text of a license notice and the key phrases that distinguish it from similar notices.

    A text matches when words totalling at least ``min_score`` of the template's weight occur within
    ``slack`` words of their expected positions, and every key phrase occurs verbatim in that span.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...]
    min_score: float = 0.7
    slack: int = 3

    @classmethod
    def phrase(cls, label: str, wording: str) -> "Template":
        """Create a template that requires an exact phrase match."""
        return cls(label, wording, (wording,), min_score=1.0, slack=0)


# Phrases that identify a license family wherever they appear in a text.
MARKERS = (
    Template.phrase("cc-by", "CC BY"),
    Template.phrase("gpl", "General Public License"),
    Template.phrase("reserved", "All rights reserved"),
)

# Standard wording of common license notices, labelled with lower-case SPDX identifiers.
NOTICES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    Template("mit", "under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Template.phrase("cc0-1.0", "CC0 1.0"),
    *(
        Template(f"{family}-{float(version)}", wording, (name, f"version {version}"))
        for family, name, versions in (
            ("gpl", "GNU General Public License", ("2", "3")),
            ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
            ("agpl", "GNU Affero General Public License", ("3",)),
        )
        for version in versions
        for wording in (
            f"under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, "
            f"either version {version} of the License",
        )
    ),
    *(
        Template.phrase(f"cc-{code.lower()}-4.0", wording)
        for code, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for wording in (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
)
