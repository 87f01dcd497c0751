"""Stop word lists used to recognise natural-language text in each supported language."""

# Function words by language code, most frequent first.
FUNCTION_WORDS = {
    "en": tuple("""
        the of and to a in is that it for was on with as by be this are at from
        or an not but have has had were which you he she they we his her their its will would
    """.split()),
    "de": tuple("""
        der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
        auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über
    """.split()),
    "fr": tuple("""
        de la le et les des en un du une que pour est dans qui par sur pas au avec
        à il ce ne se plus son aux ou mais elle sont comme on nous cette ses sa leur vous
    """.split()),
    "es": tuple("""
        de la que el en y los se las del un por con no una su para al es lo
        a como más o pero sus le ha me si sin sobre este ya entre cuando todo esta ser son
    """.split()),
}
