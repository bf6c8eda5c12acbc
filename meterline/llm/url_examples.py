"""Synthetic URLs (host and path) used to train the default URL classifier.

They only seed it with the vocabulary of gambling, pornography, rogue pharmacies, scams, piracy and
link spam. Pass your own labelled examples for a production crawl.
"""

_BLOCKED_URLS = """
    royal-casino.invalid/slots/bonus            www.online-casino-games.invalid/roulette
    blog.casino-jackpot.invalid/free-spins      m.lucky-slots.invalid/win-real-money
    best-poker-rooms.invalid/deposit-bonus      live-poker-casino.invalid/blackjack
    sports-betting-odds.invalid/place-bets      www.top-bets.invalid/betting-tips
    bet-and-win.invalid/gambling/jackpot        instant-lottery-win.invalid/bets/roulette
    adult-videos.invalid/xxx/hot                www.free-porn.invalid/sex-videos
    blog.adult-cams.invalid/live/nude           m.xxx-tube.invalid/porn/hardcore
    escort-agency.invalid/adult-dating          hot-sex-chat.invalid/erotic/cams
    nude-pics.invalid/nsfw/porn                 adult-hookup.invalid/escort/erotic
    cheap-viagra.invalid/buy-pills-online       www.discount-pills.invalid/cialis/order
    no-prescription-meds.invalid/viagra         blog.miracle-diet-pills.invalid/buy-now
    buy-steroids.invalid/cheap/pills            replica-watches.invalid/cheap-fake-brands
    payday-loans.invalid/instant-cash           get-rich-quick.invalid/easy-money
    www.claim-your-prize.invalid/free-gift      crypto-doubler.invalid/giveaway/cash
    fake-passports.invalid/counterfeit          phishing-kits.invalid/scam/malware
    free-warez.invalid/crack/keygen             m.pirate-torrents.invalid/warez/download
    buy-followers.invalid/spam-bots             link-farm.invalid/cheap-backlinks/spam
    bulk-spam-mailer.invalid/email-lists        www.click-farm.invalid/seo-spam/backlinks
"""

_ALLOWED_URLS = """
    www.daily-news.invalid/world/politics       blog.home-cooking.invalid/recipes/easy-bread
    m.city-library.invalid/books/catalog        state-university.invalid/research/papers
    www.science-journal.invalid/articles        open-source-software.invalid/docs/download
    free-encyclopedia.invalid/wiki/history      online-courses.invalid/learn/math
    travel-guide.invalid/cheap-flights/tips     www.weather-report.invalid/live/forecast
    sports-club.invalid/football/results        blog.garden-and-farm.invalid/plants/best-seeds
    health-clinic.invalid/patients/advice       www.art-museum.invalid/visit/gift-shop
    music-reviews.invalid/top-albums/videos     m.board-games.invalid/forum/rules
    local-bank.invalid/savings/money-tips       town-council.invalid/services/contact
    tech-magazine.invalid/reviews/buy-guide     primary-school.invalid/alphabet/lessons
    www.book-shop.invalid/order-online          nature-photos.invalid/gallery/birds
    job-board.invalid/careers/get-started       language-dictionary.invalid/words/quick-search
    essex-history.invalid/archive/royal-visit   sussex-walks.invalid/maps/free-routes
    better-health.invalid/diet/specialist       real-estate.invalid/homes/your-area
    www.public-radio.invalid/live/listen-now    developer-community.invalid/chat/email-lists
    film-festival.invalid/prize/program         climate-data.invalid/reports/hot-summer
    charity-fund.invalid/about/no-hunger        m.train-times.invalid/tickets/tube-link
    legal-help.invalid/law/questions            blog.family-life.invalid/stories/holidays
    car-repair.invalid/manual/engine            business-review.invalid/markets/analysis
    space-agency.invalid/missions/news          pet-care.invalid/dogs/training
    www.design-studio.invalid/projects          chess-league.invalid/games/how-to-win
"""

LABELLED_URLS = (
    *((url, True) for url in _BLOCKED_URLS.split()),
    *((url, False) for url in _ALLOWED_URLS.split()),
)
