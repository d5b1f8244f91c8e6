SELECT name, subtypes, text, flavor, artist, multiverseid, imageurl FROM newest_cards
