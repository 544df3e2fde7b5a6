from paddock.llm.word_cache import WordCache


def test_rare_words_make_room_and_frequent_ones_stay():
    asked = []

    def encode(words):
        asked.extend(words)
        return [w.encode() for w in words]

    cache = WordCache(encode, limit=20_000)
    for i in range(1000):
        assert cache.join_all([["often", f"rare{i}"]]) == [f"oftenrare{i}".encode()]
        assert len(cache.known) + len(cache.older) < 200
    assert asked.count("often") == 1
