from foreshock.llm.jobs import main

if __name__ == "__main__":
    main()
