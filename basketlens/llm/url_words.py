"""Built-in word lists for the URL filter, independent of any training corpus."""

# Keywords for the site categories excluded from a training corpus.
BLOCKED_WORDS = {
    "adult": "adult camgirl erotic escort escorts fetish hentai nude nudes porn porno sex sexy xxx",
    "advertising": "ads adserver adtrack banners clickbait popunder popup",
    "gambling": "baccarat bet bets betting bingo blackjack bookmaker casino gambling jackpot poker roulette slots",
    "pharmacy": "cialis pills steroids viagra",
    "piracy": "keygen torrent torrents warez",
    "spam": "backlinks linkfarm malware payday phishing scam spam",
}

# Neutral words that are common in host names and paths.
COMMON_WORDS = """
    about app art article bank best big blog bonus book books buy car care cheap city click cloud club code
    college daily data deal deals design dev docs easy family farm fast film food forum free game games garden
    get global good green group guide health help home hot hotel hub info kids lab learn library life live
    local login love mail market media mobile money music my net new news now offer online open page photo
    play press pro real recipes research review sale school science search server shop site smart sport sports
    star store super team tech the today top track travel tube university video videos web wiki win world your
"""

# Benign words that contain a blocked word; listing them prevents the segmenter from splitting them.
BENIGN_LOOKALIKES = """
    alphabet beta better between diabetes downloads essex heads leads middlesex roads scampi spills sussex
    threads tibet unisex uploads
"""
