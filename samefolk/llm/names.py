"""Word lists for detecting and replacing person and street names."""

# Common given names that are not also ordinary words, keyed by script and typical gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """alice amanda anna barbara camille carmen catherine charlotte claudia
        elizabeth emily emma fatima hannah isabel jane jennifer jessica julia karen laura linda
        lucia margaret maria marie mary monika olivia patricia priya sarah sophie susan""".split(),
    (
        "latin",
        "male",
    ): """ahmed andrew antonio carlos charles christopher daniel david edward
        george hans jacques james javier john jose joseph juan kevin klaus luis matthew michael
        miguel mohammed paul pedro peter pierre richard robert stefan thomas william""".split(),
    (
        "cyrillic",
        "female",
    ): """анастасия анна дарья екатерина елена ирина марина мария наталья
        ольга светлана татьяна""".split(),
    (
        "cyrillic",
        "male",
    ): """александр алексей андрей борис владимир дмитрий иван игорь михаил
        николай павел сергей""".split(),
    (
        "greek",
        "female",
    ): "αγγελική βασιλική δήμητρα ελένη ιωάννα κατερίνα μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "ανδρέας βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}

ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Honorifics that precede a person's name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

# Family name suffixes that indicate gender.
GENDERED_SUFFIXES = (
    """ov ova ová ev eva ski ska sky skaya ов ова ев ева ин ина ский ская
    ος ός ου ού ης η ας""".split()
)

# Street types by position: after the street name, after the house number, before both, or as a
# suffix of the name. Particles may connect the street type to the name.
TRAILING_STREET_TYPES = "street avenue ave road rd boulevard blvd lane terrace".split()
INFIX_STREET_TYPES = "rue avenue boulevard impasse".split()
LEADING_STREET_TYPES = "calle avenida paseo".split()
COMPOUND_STREET_SUFFIXES = "straße strasse gasse allee".split()
STREET_PARTICLES = "de des du del la".split()

STREET_WORDS = (
    TRAILING_STREET_TYPES + INFIX_STREET_TYPES + LEADING_STREET_TYPES + STREET_PARTICLES
)
