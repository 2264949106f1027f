"""Word lists for detecting person names, and names and syllables for generating surrogates."""

import re

FEMALE = "female"
MALE = "male"
SURNAME = "surname"
FEMALE_SURNAME = "female_surname"

# Role for a given name of unknown gender.
NEUTRAL = "neutral"

# Common given names and surnames in English, German, French, Spanish, Russian and Greek.
_RAW_NAMES = {
    (
        "Latin",
        FEMALE,
    ): """Alice Amanda Ana Anna Barbara Camille Carmen Charlotte Claire Elena
        Elizabeth Emily Emma Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa
        Lucía Maria María Marie Mary Monika Olivia Patricia Petra Sarah Sofia Sophie Susan
        Ursula""",
    (
        "Latin",
        MALE,
    ): """Andreas Andrew Antonio Carlos Charles Daniel David François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael
        Miguel Nicolas Paul Pedro Peter Pierre Richard Robert Stefan Steven Thomas William""",
    (
        "Latin",
        SURNAME,
    ): """Becker Bernard Brown Davis Dubois Durand Fernández Fischer García
        Hoffmann Johnson Jones Lambert López Miller Moreau Müller Pérez Romero Sánchez Schmidt Smith
        Taylor Wagner Walker Weber Wilson Wright""",
    (
        "Cyrillic",
        FEMALE,
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        MALE,
    ): """Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел
        Сергей""",
    (
        "Cyrillic",
        SURNAME,
    ): "Волков Иванов Козлов Кузнецов Лебедев Морозов Петров Попов Смирнов",
    ("Greek", FEMALE): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", MALE): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
    (
        "Greek",
        SURNAME,
    ): "Αγγελόπουλος Βλάχος Γιαννόπουλος Δημόπουλος Παπαδόπουλος Πετρόπουλος",
}

# Russian and Greek surnames have a feminine form.
NAMES = {pool: names.split() for pool, names in _RAW_NAMES.items()}
NAMES["Cyrillic", FEMALE_SURNAME] = [f"{name}а" for name in NAMES["Cyrillic", SURNAME]]
NAMES["Greek", FEMALE_SURNAME] = [
    re.sub("ος$", "ου", name) for name in NAMES["Greek", SURNAME]
]
FEMININE_ENDING = "(?:ова|ева|ина|ая|ου)$"

GIVEN_NAMES = {
    gender: [
        name for (_, role), names in NAMES.items() if role == gender for name in names
    ]
    for gender in (FEMALE, MALE)
}

# Honorifics, keyed by the gender they imply.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Madame Sra Señora Госпожа Κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Sr Señor Господин Κύριος".split(),
    None: "Dr Prof".split(),
}

# Context cues that often directly precede or follow a person's full name.
LEADING_CUES = """according to, asked, author:, by, called, cc:, ceo, colleague, contact, contact:, dear,
    director, from:, hello, hi, i am, married, met, name is, name:, named, patient, president,
    professor, senator, signed, spoke to, spoke with, thank, thanks, thanks to, to:, told, wrote
    to"""
TRAILING_CUES = """added, agreed, argued, asked, believes, died, dijo, explained, explains, noted,
    recalled, replied, sagte, said, says, schrieb, thinks, told, was born, who, writes, wrote,
    сказал, сказала"""

# Lowercase surname particles.
PARTICLES = "al bin da de del della den der di du el la le van von".split()

# Capitalised words excluded from person names: words from the names of organisations, places and
# works, and common sentence starters.
NAME_STOPWORDS = (
    """Academy Agency Airlines Airport Apache Association Avenue Bank Bay Board Center
    Centre City Cloud Club College Commission Committee Commons Company Corp Corporation Council
    County Court Creative Department East Electric Foundation Free General Government Group Hospital
    Hotel House Inc Institute International Island Journal Kingdom Lake Library License Ltd Ministry
    Motors Museum National Nations New News North Office Party Police Policy Press Public Republic
    River Road School Service Services Society Software South States Street Support Systems Team
    Times Union United University World
    After Also An And As At Before But By Contact Dear For From He Hello Hi However If In It Later
    My Of On Or Our She So Thanks That The Then They This To Today We When While With Yesterday
    Your""".split()
)

# Names that are also common words. They are not treated as person mentions on their own.
AMBIGUOUS_NAMES = """April Art August Best Bill Black Day Early Good Grant Hope Just June Little Long
    Major March Mark May More Page Rich Rose Short Still Summer White Will Young""".split()

# Consonants, vowels and per-role suffixes for generating synthetic names in each script.
SYLLABLE_LETTERS = {
    "Latin": ("b d f g h k l m n p r s t v w z", "a e i o u"),
    "Cyrillic": ("б в г д ж з к л м н п р с т ф ш", "а е и о у"),
    "Greek": ("β γ δ ζ θ κ λ μ ν π ρ σ τ φ χ", "α ε η ι ο"),
}
NAME_SUFFIXES = {
    ("Latin", FEMALE): "lia na ra sa",
    ("Latin", MALE): "do lius mund ric",
    ("Latin", NEUTRAL): "ley lin ren sey",
    ("Latin", SURNAME): "berg ford mann nez ski son ton",
    ("Cyrillic", FEMALE): "лия на ра",
    ("Cyrillic", MALE): "мир рий слав",
    ("Cyrillic", NEUTRAL): "ля ня ша",
    ("Cyrillic", SURNAME): "ков лев нин",
    ("Cyrillic", FEMALE_SURNAME): "кова лева нина",
    ("Greek", FEMALE): "λία νή ρία",
    ("Greek", MALE): "λής νός ράς",
    ("Greek", NEUTRAL): "λί νί ρί",
    ("Greek", SURNAME): "δάκης λίδης νόπουλος",
    ("Greek", FEMALE_SURNAME): "δάκου λίδου νοπούλου",
}
