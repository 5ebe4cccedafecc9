"""Identity terms that are swapped to generate counterfactual sentences about a different demographic group."""

# Neutral terms for demographic groups. Terms in the same tuple are interchangeable without changing a sentence's tone.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "homosexual",
        "heterosexual",
        "straight",
        "queer",
        "transgender",
        "nonbinary",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "indian",
        "mexican",
        "chinese",
        "american",
    ),
    ("immigrants", "refugees", "citizens", "foreigners"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
